"""Build each document's set of word n-grams, sorted by ascending document frequency.

Documents are hash-partitioned into blocks of bounded size. Each block counts its n-grams locally and sends
the partial counts to the shards that own them, which aggregate them and return the totals. An n-gram found
in every document therefore costs one entry per block, and neither block nor shard size grows with the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix_hashes,
    run_start_mask,
)
from postsift.llm.frames import keep_at_most_two_copies, has_skewed_id, row_key
from postsift.operators.lookup import LookupTable
from postsift.session import get_task_count

_BLOCK_BYTES = 6 * 1024 * 1024
_ROW_BYTES = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for two documents to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    def reached(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold. Accepts arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def build_ordered_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per document: ``doc_id``, ``doc`` (its row key), ``size``, ``set_id`` and ``grams``.

    ``grams`` holds the 64-bit hashes of the shingles that may also occur in other documents, rarest first.
    Shingles unique to the document would sort first, but cannot match and so only count toward ``size``.
    Identical sets have the same ``set_id``. If too few shingles are shared to meet the similarity
    threshold, ``set_id`` is null and ``grams`` is empty.

    Rows with the same id and text all hash to one block. When ids are skewed, at most two copies of each
    row are processed, and the resulting set is joined back to all copies.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", row_key().alias("doc"))
    if not has_skewed_id(texts):
        return _order_in_blocks(texts, config)
    shingle_sets = (
        _order_in_blocks(keep_at_most_two_copies(texts), config)
        .drop("doc_id")
        .dropDuplicates(["doc"])
    )
    return LookupTable(shingle_sets, "doc").attach(texts.drop("text"))


def _order_in_blocks(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    (total_bytes,) = texts.agg(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES))
    ).first()
    num_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES), get_task_count(texts.sparkSession)
    )

    def group_by_block():
        return texts.select(
            "*", F.pmod(F.xxhash64("doc"), num_blocks).alias("block")
        ).groupBy("block")

    partial_counts = group_by_block().applyInArrow(
        lambda block: _count_block(block, config.words, num_blocks),
        "shard bigint, asked_by bigint, grams binary, counts binary",
    )
    totals = partial_counts.groupBy("shard").applyInArrow(
        _sum_shard_counts, "shard bigint, asked_by bigint, counts binary"
    )
    return (
        group_by_block()
        .cogroup(totals.groupBy("asked_by"))
        .applyInArrow(
            lambda block, shard_totals: _order_block(block, shard_totals, config),
            "doc_id bigint, doc binary, size bigint, set_id binary, grams array<bigint>",
        )
    )


def _hash_shingles(block: pa.Table, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs as parallel arrays, sorted by hash."""
    words = Words.of(pc.ascii_lower(block["text"].combine_chunks()))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    hashes = words.gram_hashes(shingle_size)[
        concat_ranges(words.bounds[:-1], shingle_counts)
    ]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    row_indices = owners(shingle_counts)[order]
    is_first = run_start_mask(hashes, row_indices)
    return hashes[is_first], row_indices[is_first]


def _count_block(block: pa.Table, shingle_size: int, num_shards: int) -> pa.Table:
    """Compute each shingle's document frequency within a block, returning one row per target shard.

    The upper 32 bits of a hash select the shard, and only the lower 32 bits are sent. Shingles that collide
    within a shard share one count. This can change their sort position, but does so consistently across
    documents, which is all the join requires.
    """
    hashes, _ = _hash_shingles(block, shingle_size)
    run_starts = np.flatnonzero(run_start_mask(hashes))
    distinct_hashes = hashes[run_starts]
    counts = np.diff(run_starts, append=len(hashes))
    shift = np.uint64(32)
    shards, lengths = np.unique(
        (distinct_hashes >> shift) * np.uint64(num_shards) >> shift, return_counts=True
    )
    return pa.table(
        {
            "shard": shards.astype(np.int64),
            "asked_by": pa.repeat(block["block"][0], len(shards)),
            "grams": _pack_uint32(distinct_hashes, lengths),
            "counts": _pack_uint32(counts, lengths),
        }
    )


def _sum_shard_counts(questions: pa.Table) -> pa.Table:
    shingle_ids = (
        pa.array(_unpack_uint32(questions["grams"]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.minimum(
        np.bincount(shingle_ids, _unpack_uint32(questions["counts"])),
        np.iinfo(np.uint32).max,
    )
    lengths = pc.binary_length(questions["grams"]).to_numpy() // 4
    return questions.select(["shard", "asked_by"]).append_column(
        "counts", _pack_uint32(totals[shingle_ids], lengths)
    )


def _order_block(
    block: pa.Table, shard_totals: pa.Table, config: SimilarityConfig
) -> pa.Table:
    hashes, row_indices = _hash_shingles(block, config.words)
    frequencies = _unpack_uint32(shard_totals.sort_by("shard")["counts"])[
        np.cumsum(run_start_mask(hashes)) - 1
    ]
    sizes = np.bincount(row_indices, minlength=len(block))
    shared_counts = np.bincount(row_indices[frequencies > 1], minlength=len(block))
    can_match = (sizes > 0) & config.reached(shared_counts, sizes, shared_counts)
    selected = np.flatnonzero((frequencies > 1) & can_match[row_indices])
    selected = selected[np.lexsort((frequencies[selected], row_indices[selected]))]
    checksums = np.zeros((len(block), 2), np.uint64)
    np.add.at(checksums[:, 0], row_indices, mix_hashes(hashes))
    np.add.at(checksums[:, 1], row_indices, mix_hashes(~hashes))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "doc": block["doc"],
            "size": sizes,
            "set_id": pa.array(
                [checksum.tobytes() for checksum in checksums],
                pa.binary(),
                mask=~can_match,
            ),
            "grams": to_list_array(
                hashes[selected].view(np.int64), shared_counts * can_match
            ),
        }
    )


def _pack_uint32(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack runs of uint32 values into binary values so Spark can shuffle them without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(values.astype(np.uint32)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack_uint32(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint32)
