"""Token vector aggregation over texts, shared by the linear and adapter models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import (
    WORD_BUCKETS,
    digest,
    hashed_words,
    letter_runs,
    word_bucket,
    words,
)
from postsift.operators.columns import with_column_from_weights, with_column_once
from postsift.operators.lookup import LookupTable, get_broadcast_limit
from postsift.sources.storage import require_batch_df, stage

# The supplied models accept 512 tokens, including the special start and end tokens.
MODEL_TOKENS = 512
TEXT_TOKENS = MODEL_TOKENS - 2

_BYTES_PER_TOKEN = 64
_VECTOR_SUMS_SCHEMA = (
    "struct<total: array<double>, runs: bigint, tokens: bigint, known: bigint>"
)
# The only two non-ASCII characters whose lowercase form contains a letter in a-z: the dotted
# capital I, which also produces a combining dot, and the Kelvin sign.
_LOWER_TO_ASCII = {"\u0130": "i ", "\u212a": "k"}
_LETTER_TRANSLATION_TABLE = bytes(
    code if bytes([code]).isalpha() else ord(" ") for code in range(256)
).lower()


def split_letter_runs(texts: pa.Array) -> pa.ListArray:
    """Tokenize an Arrow batch the same way as ``letter_runs``. Texts with no tokens return null."""
    for character, lowered in _LOWER_TO_ASCII.items():
        texts = pc.replace_substring(texts, character, lowered)
    validity, offsets, data = texts.buffers()
    letters = pa.py_buffer(data.to_pybytes().translate(_LETTER_TRANSLATION_TABLE))
    normalized = pc.ascii_trim_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, letters])
    )
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )


@dataclass(frozen=True)
class TokenVectors:
    """An in-memory vocabulary where row ``i`` of ``vectors`` is the vector for ``tokens[i]``."""

    tokens: pa.Array
    vectors: np.ndarray

    @classmethod
    def fetch(cls, table: DataFrame, width: int) -> TokenVectors | None:
        """Collect a table of ``token`` and ``vector``, or return None if it exceeds the broadcast limit."""
        max_rows = get_broadcast_limit(table.sparkSession) // (
            _BYTES_PER_TOKEN + 8 * width
        )
        arrow_table = table.select("token", "vector").limit(max_rows + 1).toArrow()
        return cls.of(arrow_table, width) if len(arrow_table) <= max_rows else None

    @classmethod
    def of(cls, table: pa.Table, width: int) -> TokenVectors:
        vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), width)
        return cls(table["token"].combine_chunks(), vectors)

    def vector(self, token: str) -> np.ndarray:
        return self.vectors[self.tokens.to_pylist().index(token)]

    def sums(
        self, texts: pa.Array, max_tokens: int | None, distinct: bool
    ) -> dict[str, np.ndarray]:
        """Compute the ``Vocabulary.with_sums`` fields for each text. Duplicate texts are processed once."""
        encoded = texts.dictionary_encode(null_encoding="encode")
        sums = self.token_sums(
            split_letter_runs(encoded.dictionary), max_tokens, distinct
        )
        return {
            name: values[encoded.indices.to_numpy()] for name, values in sums.items()
        }

    def token_sums(
        self, token_lists: pa.ListArray, max_tokens: int | None, distinct: bool
    ) -> dict[str, np.ndarray]:
        """Compute the same fields as ``sums`` for texts that are already tokenized."""
        run_counts = (
            pc.list_value_length(token_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        row_ids = np.repeat(np.arange(len(token_lists)), run_counts)
        token_ids = (
            pc.index_in(token_lists.flatten(), self.tokens).fill_null(-1).to_numpy()
        )
        mask, token_counts = token_ids >= 0, run_counts
        if max_tokens is not None and run_counts.max(initial=0) > max_tokens:
            mask &= (
                np.arange(len(row_ids)) - (run_counts.cumsum() - run_counts)[row_ids]
                < max_tokens
            )
            token_counts = np.minimum(run_counts, max_tokens)
        row_ids = row_ids[mask]
        token_ids = token_ids[mask]
        known_counts = np.bincount(row_ids, minlength=len(token_lists))
        if distinct:
            pairs = np.sort(row_ids << 32 | token_ids)
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            row_ids = pairs >> 32
            token_ids = pairs & 0xFFFFFFFF
        total = np.zeros((len(token_lists), self.vectors.shape[1]))
        for dimension, weights in enumerate(self.vectors.T):
            total[:, dimension] = np.bincount(
                row_ids, weights[token_ids], len(token_lists)
            )
        return {
            "total": total,
            "runs": run_counts,
            "tokens": token_counts,
            "known": known_counts,
        }


class Vocabulary:
    """A table of any size that maps each ``token`` to a ``vector`` of length ``width``.

    If the table fits within the broadcast limit, every task holds a copy and sums vectors locally.
    Otherwise, the tokens of each distinct text are joined with the table.

    Tokens are runs of the letters a-z or, if ``hashed``, the hash buckets of words in any script.
    Letter runs are split and summed in Arrow batches, which is several times faster than Spark's
    interpreted array functions. Hash buckets are computed and summed in Spark, without a Python worker.
    """

    def __init__(self, table: DataFrame, width: int, hashed: bool = False):
        self.table = table.select("token", "vector")
        self.width, self.hashed = width, hashed
        self._in_memory = TokenVectors.fetch(self.table, width)
        self._lookup = (
            LookupTable(self.table, "token") if self._in_memory is None else None
        )

    def with_sums(
        self,
        df: DataFrame,
        text: Column,
        name: str,
        max_tokens: int | None = None,
        distinct: bool = True,
    ) -> DataFrame:
        """Add a struct column ``name`` with token counts and the vector sum, or null if ``text`` is null.

        ``runs`` is the token count before truncation, ``tokens`` the count after truncation to
        ``max_tokens``, and ``known`` the number of those found in the vocabulary. ``total`` is the sum
        of their vectors, with tokens deduplicated first if ``distinct``.
        """
        require_batch_df(df)
        if self._in_memory is None:
            keyed = stage(df.withColumn("_text_key", digest(text)))
            sums = self._joined_sums(
                keyed.select("_text_key", text.alias("_text")),
                name,
                max_tokens,
                distinct,
            )
            return (
                LookupTable(sums, "_text_key").attach(keyed).select(*df.columns, name)
            )

        if self.hashed:
            return self._with_bucket_sums(df, text, name, max_tokens, distinct)

        compute_sums = self._in_memory.sums
        width = self.width

        @F.arrow_udf(_VECTOR_SUMS_SCHEMA)
        def sum_token_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                sums = compute_sums(texts, max_tokens, distinct)
                sums["total"] = pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1) * width, sums["total"].ravel()
                )
                yield pa.StructArray.from_arrays(
                    list(sums.values()), list(sums), mask=texts.is_null()
                )

        return with_column_once(df, name, sum_token_vectors(text))

    def _with_bucket_sums(
        self,
        df: DataFrame,
        text: Column,
        name: str,
        max_tokens: int | None,
        distinct: bool,
    ) -> DataFrame:
        vocab = self._in_memory.tokens
        vectors = self._in_memory.vectors
        token_ids = pc.index_in(
            pa.array(np.arange(WORD_BUCKETS)).cast(vocab.type), vocab
        )
        by_bucket = pa.ListArray.from_arrays(
            np.arange(len(vocab) + 1) * self.width, vectors.ravel()
        ).take(token_ids)

        def compute_sums(buckets: Column, bucket_vectors: Column) -> Column:
            def add_vector(total: Column, bucket: Column) -> Column:
                return F.coalesce(
                    F.zip_with(
                        total, bucket_vectors[bucket], lambda acc, weight: acc + weight
                    ),
                    total,
                )

            tokens = buckets if max_tokens is None else F.slice(buckets, 1, max_tokens)
            known_tokens = F.filter(
                tokens, lambda bucket: bucket_vectors[bucket].isNotNull()
            )
            zeros = F.array_repeat(F.lit(0.0), self.width)
            fields = F.struct(
                F.aggregate(
                    F.array_distinct(tokens) if distinct else tokens, zeros, add_vector
                ).alias("total"),
                F.size(buckets).cast("bigint").alias("runs"),
                F.size(tokens).cast("bigint").alias("tokens"),
                F.size(known_tokens).cast("bigint").alias("known"),
            )
            return F.when(buckets.isNotNull(), fields)

        return with_column_from_weights(
            df, name, F.transform(words(text), word_bucket), by_bucket, compute_sums
        )

    def _joined_sums(
        self, texts: DataFrame, name: str, max_tokens: int | None, distinct: bool
    ) -> DataFrame:
        tokenize = hashed_words if self.hashed else letter_runs
        tokenized = (
            texts.dropna()
            .distinct()
            .select("_text_key", tokenize(F.col("_text")).alias("all"))
        )
        tokens = F.col("all") if max_tokens is None else F.slice("all", 1, max_tokens)
        token_counts = (
            tokenized.select(
                "_text_key",
                F.size("all").cast("bigint").alias("runs"),
                tokens.alias("tokens"),
            )
            .select("_text_key", "runs", F.explode_outer("tokens").alias("token"))
            .groupBy("_text_key", "runs", "token")
            .agg(F.count("token").alias("uses"))
        )
        vector = F.col("vector")
        frequency = F.lit(1) if distinct else F.col("uses")
        sums = F.struct(
            F.array(
                *(
                    F.zeroifnull(F.sum(vector[index] * frequency))
                    for index in range(self.width)
                )
            ).alias("total"),
            F.max("runs").alias("runs"),
            F.sum("uses").alias("tokens"),
            F.sum(F.when(vector.isNotNull(), F.col("uses")).otherwise(0)).alias(
                "known"
            ),
        )
        return (
            self._lookup.attach(token_counts).groupBy("_text_key").agg(sums.alias(name))
        )
