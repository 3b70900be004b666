"""A low-rank adapter (LoRA) and classification head, stored separately from the frozen base model."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from postsift.models.base_model import BaseModel
from postsift.models.batched import BatchModel, Predict
from postsift.sources.storage import exists, qualify_uri, make_folder, open_folder

MATRICES = ("down", "up", "head")
ADAPTER_FILE = "adapter.json"


@dataclass(frozen=True)
class Adapter:
    """LoRA weights for the logits ``head * relu((layer + alpha / rank * up * down) * x)``.

    ``layer`` is the base model's weight matrix and ``x`` is its encoding of the input.
    """

    down: np.ndarray
    up: np.ndarray
    head: np.ndarray
    alpha: float = 32

    @classmethod
    def untrained(cls, layer: np.ndarray, rank: int = 8, seed: int = 0) -> Adapter:
        """Initialize an adapter with a zero weight update and a head that gives both classes equal logits."""
        output_dim, input_dim = layer.shape
        down = np.random.default_rng(seed).normal(
            scale=input_dim**-0.5, size=(rank, input_dim)
        )
        return cls(down, np.zeros((output_dim, rank)), np.zeros((2, output_dim)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Adapter:
        with open_folder(qualify_uri(spark, folder)).open_input_file(
            ADAPTER_FILE
        ) as file:
            state = json.loads(file.read())
        adapter = cls(
            *(np.array(state[name], np.float64) for name in MATRICES), state["alpha"]
        )
        if state["rank"] != adapter.rank:
            raise ValueError(
                f"The adapter in {folder} states rank {state['rank']} but has rank {adapter.rank}."
            )
        return adapter

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the hyperparameters and weight matrices to a folder. Raise if it already contains an adapter."""
        if exists(spark, f"{folder}/{ADAPTER_FILE}"):
            raise FileExistsError(f"{folder} already holds an adapter.")
        state = {
            "rank": self.rank,
            "alpha": self.alpha,
            **{name: getattr(self, name).tolist() for name in MATRICES},
        }
        with open_folder(make_folder(spark, folder)).open_output_stream(
            ADAPTER_FILE
        ) as file:
            file.write(json.dumps(state).encode())

    @property
    def rank(self) -> int:
        return len(self.down)

    @property
    def scaling(self) -> float:
        return self.alpha / self.rank

    def merged_with(self, layer: np.ndarray) -> np.ndarray:
        """Return the layer with the low-rank update merged in. Raise if the shapes are incompatible."""
        output_dim, input_dim = layer.shape
        shapes = [getattr(self, name).shape for name in MATRICES]
        if shapes != [(self.rank, input_dim), (output_dim, self.rank), (2, output_dim)]:
            raise ValueError(
                f"An adapter of shapes {shapes} does not fit a base layer of shape {layer.shape}."
            )
        return layer + self.scaling * self.up @ self.down


def build_adapted_model(
    base_model: BaseModel, adapter: Adapter, batch_size: int = 32
) -> BatchModel:
    """Build a classifier from a base model and an adapter. A load error or shape mismatch fails the job."""

    def load() -> Predict:
        encode, layer = base_model.load()
        merged_weights = adapter.merged_with(layer)

        def predict(texts: list[str]) -> np.ndarray:
            # Unlike matmul, einsum uses the same summation order regardless of the other rows in the batch.
            hidden = np.einsum("hx,nx->nh", merged_weights, encode(texts))
            return np.einsum("ch,nh->nc", adapter.head, np.maximum(hidden, 0))

        return predict

    return BatchModel(load, batch_size)
