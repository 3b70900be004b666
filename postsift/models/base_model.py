"""Frozen base model of a classifier, stored in a folder that workers load directly."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.models.transformer import MODEL_FILE, SMOKE_TEST_TEXTS, load_transformer
from postsift.models.vocabulary import TEXT_TOKENS, TokenVectors
from postsift.sources.storage import make_folder, open_folder

START, END, UNKNOWN = "[CLS]", "[SEP]", "[UNK]"
LAYER_FILE = "base.npy"
_EMBEDDINGS = "embeddings"

Encode = Callable[[list[str]], np.ndarray]


class FrozenBackbone(NamedTuple):
    """An encoder that returns one vector per text, and the dense layer applied to its output."""

    encode: Encode
    layer: np.ndarray


@dataclass(frozen=True)
class BaseModel:
    """An encoder and an optional ``base.npy``, stored at a URI or absolute path accessible to every executor.

    The encoder is either a transformer (``model.onnx`` and ``tokenizer.json``) or a table of token
    embeddings that are mean-pooled. If the transformer returns one vector per token, the first (CLS)
    vector is used. ``base.npy`` holds the dense layer that an adapter modifies and defaults to the identity.
    """

    folder: str

    @classmethod
    def store(
        cls, embeddings_df: DataFrame, layer: np.ndarray, folder: str
    ) -> BaseModel:
        """Write a dense layer and a ``token``/``embedding`` table of any size to a new folder."""
        embeddings_df.select("token", F.col("embedding").alias("vector")).write.parquet(
            f"{folder}/{_EMBEDDINGS}"
        )
        model = cls(make_folder(embeddings_df.sparkSession, folder))
        with open_folder(model.folder).open_output_stream(LAYER_FILE) as file:
            np.save(file, layer)
        return model

    def load(self) -> FrozenBackbone:
        fs = open_folder(self.folder)
        if fs.get_file_info(MODEL_FILE).is_file:
            encode = _build_cls_encoder(load_transformer(self.folder))
        else:
            encode = _build_mean_pooling_encoder(
                pq.read_table(_EMBEDDINGS, filesystem=fs)
            )
        embedding_dim = encode(SMOKE_TEST_TEXTS).shape[1]
        if not fs.get_file_info(LAYER_FILE).is_file:
            return FrozenBackbone(encode, np.eye(embedding_dim))
        with fs.open_input_file(LAYER_FILE) as file:
            layer = np.load(file)
        if layer.shape[1:] != (embedding_dim,):
            raise ValueError(
                f"A layer of shape {layer.shape} cannot follow an encoder of width {embedding_dim}."
            )
        return FrozenBackbone(encode, layer)


def _build_cls_encoder(transformer: Encode) -> Encode:
    def encode(texts: list[str]) -> np.ndarray:
        output = transformer(texts)
        return (output[:, 0] if output.ndim == 3 else output).astype(np.float64)

    return encode


def _build_mean_pooling_encoder(table: pa.Table) -> Encode:
    embeddings = TokenVectors.of(table, width=len(table["vector"][0]))
    cls_vector, sep_vector, unk_vector = map(embeddings.vector, (START, END, UNKNOWN))

    def encode(texts: list[str]) -> np.ndarray:
        sums = embeddings.sums(
            pa.array(texts, pa.string()), TEXT_TOKENS, distinct=False
        )
        unk_sums = np.outer(sums["tokens"] - sums["known"], unk_vector)
        return (sums["total"] + unk_sums + cls_vector + sep_vector) / (
            sums["tokens"] + 2
        )[:, None]

    return encode
