"""Batched text inference for arbitrary Python models."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.models.resident import WorkerCachedLoader
from postsift.operators.columns import with_column_once

Predict = Callable[[list[str]], np.ndarray]
# Native runtimes raise generic exceptions when they run out of memory, so match on the message.
_OOM_PATTERN = r"(?i)out of memory|failed to allocate|bad.alloc"


@dataclass(frozen=True)
class BatchModel:
    """A classifier backed by ``load``, which returns a function that predicts two logits per text.

    ``load`` runs once per worker process, and a load failure fails the job. A prediction error yields
    null only for the texts that cause it, except for resource errors (memory or OS), which fail the task.
    """

    load: Callable[[], Predict]
    batch_size: int = 256

    @cached_property
    def _loaded(self) -> WorkerCachedLoader:
        return WorkerCachedLoader(self.load)

    def with_margin(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        loader, batch_size = self._loaded, self.batch_size

        @F.arrow_udf("double")
        def model_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = loader.get()
            for texts in batches:
                margins = score_texts(predict, texts.to_pylist(), batch_size)
                yield pa.array(margins, pa.float64(), from_pandas=True)

        return with_column_once(df, output_col, model_margin(text))


def score_texts(
    predict: Predict, texts: list[str | None], batch_size: int
) -> list[float | None]:
    """Return the logit margin for each text, or None if the text is None or inference fails on it."""
    outputs = run_batched_inference(predict, texts, batch_size)
    if any(logits is not None and len(logits) != 2 for logits in outputs):
        raise ValueError("Expected two logits for each text.")
    return [logits and logits[1] - logits[0] for logits in outputs]


def run_batched_inference(
    model: Predict, texts: list[str | None], batch_size: int
) -> list[list[float] | None]:
    """Return the output vector for each text, or None if the text is None or inference fails on it.

    Texts are deduplicated, then batched by length to minimize padding.
    A failed batch is bisected until the failing texts are isolated.
    """
    unique_texts = sorted(
        {text for text in texts if text is not None}, key=lambda text: (len(text), text)
    )
    pending_batches = [
        unique_texts[start : start + batch_size]
        for start in range(0, len(unique_texts), batch_size)
    ]
    outputs, errors = {}, []
    while pending_batches:
        batch = pending_batches.pop()
        try:
            batch_output = np.asarray(model(batch), dtype=np.float64)
        except Exception as error:
            if _is_resource_error(error):
                raise
            if len(batch) > 1:
                pending_batches += [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            else:
                errors.append(repr(error))
            continue
        if batch_output.ndim != 2 or len(batch_output) != len(batch):
            raise ValueError(
                f"Expected a row of numbers for each of {len(batch)} texts, got shape {batch_output.shape}."
            )
        outputs.update(zip(batch, batch_output.tolist()))
    if errors:
        logging.getLogger(__name__).warning(
            "The model failed on %d texts, first with %s", len(errors), errors[0]
        )
    return [outputs.get(text) for text in texts]


def _is_resource_error(error: Exception) -> bool:
    if isinstance(error, (ValueError, LookupError)):
        # These messages often include the input text, which could falsely match the OOM pattern.
        return False
    return (
        isinstance(error, (MemoryError, OSError))
        or re.search(_OOM_PATTERN, str(error)) is not None
    )
