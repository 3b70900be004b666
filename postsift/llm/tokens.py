"""Token counting with a byte-level BPE tokenizer."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postsift.llm.arrays import lengths_to_offsets, iter_chunk_slices
from postsift.models.resident import WorkerCachedLoader
from postsift.sources.storage import resolve_file_system

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer pre-tokens are encoded in chunks of this many characters.
MAX_RUN = 4096
_MAX_RANK_FILE_BYTES = 64 * 1024 * 1024


def token_count(
    spark: SparkSession, text: Column, ranks_path: str | None = None
) -> Column:
    """Return the number of tokens in ``text``, or 0 for null. Special tokens are encoded as ordinary text.

    ``ranks_path`` points to a tiktoken rank file and defaults to ``byte_bpe_50k.tiktoken`` in the directory set by
    the ``TOKENIZER_DIR`` environment variable. The driver reads and broadcasts it, so executors do not need the file.
    """
    file_system, path = resolve_file_system(
        ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )
    with file_system.open_input_file(path) as file:
        if file.size() > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a rank file.")
        broadcast_ranks = spark.sparkContext.broadcast(file.read())
    encoding = WorkerCachedLoader(lambda: load_encoding(broadcast_ranks.value))

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                pa.array(count_batch_tokens(texts[chunk], encoding.get()))
                for chunk in iter_chunk_slices(texts)
            )

    return count_tokens(text)


def load_encoding(rank_bytes: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_bytes.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_batch_tokens(texts: pa.Array, encoding: tiktoken.Encoding) -> np.ndarray:
    """Count tokens per text by splitting at guaranteed token boundaries and encoding each distinct piece once.

    The tokenizer always splits before a space that is adjacent to a visible ASCII character.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True
    # Do not look ahead from a text's last byte: the next byte belongs to the next text.
    is_boundary[:-1] |= (data == 0x20) & (
        np.roll(is_visible, 1) | np.roll(is_visible, -1) & ~is_boundary[1:]
    )
    piece_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(piece_offsets) - 1, buffers
    ).dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
    token_counts = np.fromiter(
        (_count_piece_tokens(piece, encoding) for piece in distinct_pieces), np.int64
    )
    return np.diff(
        lengths_to_offsets(token_counts[pieces.indices.to_numpy()])[
            np.searchsorted(piece_offsets, bounds)
        ]
    )


def _count_piece_tokens(piece: str, encoding: tiktoken.Encoding) -> int:
    if len(piece) <= MAX_RUN:
        return len(encoding.encode_ordinary(piece))
    runs = regex.findall(SPLIT_PATTERN, piece)
    return sum(
        _count_piece_tokens(run[i : i + MAX_RUN], encoding)
        for run in runs
        for i in range(0, len(run), MAX_RUN)
    )
