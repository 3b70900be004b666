"""Distributed fine-tuning of an adapter and classification head on embeddings from a frozen base model."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.models.adapter import MATRICES, Adapter
from postsift.models.base_model import BaseModel
from postsift.models.batched import run_batched_inference
from postsift.models.resident import WorkerCachedLoader
from postsift.sources.storage import materialize

_ENCODING_BATCH = 32
_LOSS = "loss"


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameters for ``fine_tune``. Rank and alpha are set on the adapter; dropout applies to its input.

    One in every ``validation_every`` examples is held out for validation. Training stops early after
    ``patience`` consecutive epochs that fail to improve the validation loss by more than ``min_gain``.
    """

    dropout: float = 0.05
    learning_rate: float = 0.003
    batch_size: int = 32
    rows_per_shard: int = 2048
    max_epochs: int = 200
    validation_every: int = 5
    patience: int = 3
    min_gain: float = 0.002
    seed: int = 0


def fine_tune(
    base_model: BaseModel,
    adapter: Adapter,
    examples: DataFrame,
    config: TuningConfig = TuningConfig(),
) -> Adapter:
    """Fine-tune an adapter and its head on the ``label_id``, ``text`` and ``is_disaster`` columns.

    The base model is frozen, so each text is encoded once; texts that fail to encode are dropped.
    Examples are hash-partitioned into shards of bounded size. In each epoch, every shard runs Adam from
    the shared weights and Spark averages the results (iterative parameter mixing). Returns the adapter
    with the best validation loss, which may be the initial one. The result is independent of input
    order and partitioning.
    """
    num_examples = examples.count()
    if not num_examples:
        return adapter
    backbone_loader = WorkerCachedLoader(base_model.load)
    shards = materialize(
        _encode_shards(
            backbone_loader, examples, math.ceil(num_examples / config.rows_per_shard)
        )
    )
    best_adapter = adapter
    best_loss = math.inf
    best_epoch = 0
    for epoch in range(config.max_epochs + 1):
        loss, next_adapter = _train_epoch(
            backbone_loader, adapter, shards, config, epoch
        )
        if loss < best_loss - config.min_gain:
            best_adapter = adapter
            best_loss = loss
            best_epoch = epoch
        if epoch - best_epoch >= config.patience:
            break
        adapter = next_adapter
    return best_adapter


def _encode_shards(
    backbone_loader: WorkerCachedLoader, examples: DataFrame, num_shards: int
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            run_batched_inference(
                backbone_loader.get().encode, texts.to_pylist(), _ENCODING_BATCH
            ),
            pa.list_(pa.float64()),
        )

    id_hash = F.xxhash64("label_id")
    encoded_df = examples.select(
        id_hash.alias("position"),
        encode("text").alias("x"),
        F.col("is_disaster").alias("y"),
    )
    valid_rows = F.collect_list(F.when(F.col("x").isNotNull(), F.struct("*")))
    shards = encoded_df.groupBy(F.pmod("position", F.lit(num_shards)).alias("shard"))
    return (
        shards.agg(F.sort_array(valid_rows).alias("rows"))
        .select("shard", "rows.x", "rows.y")
        .filter(F.size("y") > 1)
    )


def _train_epoch(
    backbone_loader: WorkerCachedLoader,
    adapter: Adapter,
    shards: DataFrame,
    config: TuningConfig,
    epoch: int,
) -> tuple[float, Adapter]:
    """Train for one epoch and return the validation loss of the input ``adapter`` along with the updated adapter."""

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layer = backbone_loader.get().layer
        for batch in batches:
            for shard_id, vectors, labels in zip(*batch.columns):
                y = labels.values.to_numpy()
                x = vectors.values.flatten().to_numpy().reshape(len(y), -1)
                validation_mask = np.arange(len(y)) % config.validation_every == 0
                loss = mean_cross_entropy(
                    layer, adapter, x[validation_mask], y[validation_mask]
                )
                rng = np.random.default_rng([config.seed, epoch, shard_id.as_py()])
                shard_adapter = _run_adam_steps(
                    layer,
                    adapter,
                    x[~validation_mask],
                    y[~validation_mask],
                    config,
                    rng,
                )
                flat_arrays = [
                    [loss],
                    *(getattr(shard_adapter, name).ravel() for name in MATRICES),
                ]
                yield pa.record_batch(
                    {
                        "name": [_LOSS, *MATRICES],
                        "cells": flat_arrays,
                        "rows": [len(y)] * len(flat_arrays),
                    }
                )

    averages_df = (
        shards.mapInArrow(train_shards, "name string, cells array<double>, rows bigint")
        .select("name", "rows", F.posexplode("cells").alias("position", "cell"))
        .groupBy("name", "position")
        .agg(F.bround(F.sum(F.col("cell") * F.col("rows")) / F.sum("rows"), 9))
    )
    averages = {
        _LOSS: np.array(math.inf),
        **{name: getattr(adapter, name).astype(np.float64) for name in MATRICES},
    }
    for name, position, value in averages_df.collect():
        averages[name].flat[position] = value
    return float(averages.pop(_LOSS)), replace(adapter, **averages)


def mean_cross_entropy(
    layer: np.ndarray, adapter: Adapter, x: np.ndarray, y: np.ndarray
) -> float:
    """Return the mean cross-entropy loss for inputs ``x`` and labels ``y``."""
    logits = np.maximum(x @ adapter.merged_with(layer).T, 0) @ adapter.head.T
    return float(np.mean(np.logaddexp(*logits.T) - logits[np.arange(len(y)), y]))


def compute_gradients(
    layer: np.ndarray,
    adapter: Adapter,
    x: np.ndarray,
    adapter_x: np.ndarray,
    y: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return the mean cross-entropy gradient for each matrix. ``adapter_x`` is ``x`` after adapter dropout."""
    bottleneck = adapter_x @ adapter.down.T
    hidden = np.maximum(x @ layer.T + adapter.scaling * bottleneck @ adapter.up.T, 0)
    logits = hidden @ adapter.head.T
    grad_logits = (
        np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        - np.eye(2)[y]
    ) / len(y)
    grad_adapter = adapter.scaling * (grad_logits @ adapter.head) * (hidden > 0)
    return {
        "down": (grad_adapter @ adapter.up).T @ adapter_x,
        "up": grad_adapter.T @ bottleneck,
        "head": grad_logits.T @ hidden,
    }


def _run_adam_steps(
    layer: np.ndarray,
    adapter: Adapter,
    x: np.ndarray,
    y: np.ndarray,
    config: TuningConfig,
    rng: np.random.Generator,
) -> Adapter:
    """Run one pass of Adam over a shard. Smaller shards are cycled to match the step count of a full shard."""
    first_moment = dict.fromkeys(MATRICES, 0.0)
    second_moment = dict.fromkeys(MATRICES, 0.0)
    indices = np.resize(rng.permutation(len(y)), max(len(y), config.rows_per_shard))
    for step, batch_idx in enumerate(
        np.array_split(indices, math.ceil(len(indices) / config.batch_size)), start=1
    ):
        dropout_mask = (rng.random(x[batch_idx].shape) >= config.dropout) / (
            1 - config.dropout
        )
        updated_weights = {}
        for name, gradient in compute_gradients(
            layer, adapter, x[batch_idx], x[batch_idx] * dropout_mask, y[batch_idx]
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            direction = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8)
            )
            updated_weights[name] = (
                getattr(adapter, name) - config.learning_rate * direction
            )
        adapter = replace(adapter, **updated_weights)
    return adapter
