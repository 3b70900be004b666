"""Words of many texts at once, as flat Arrow and NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Words:
    """Runs of anything but ASCII white space. Text ``i`` has ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        flat = pieces.flatten()
        filled = pc.binary_length(flat).to_numpy() > 0
        return cls(
            flat.filter(filled),
            lengths_to_offsets(filled)[
                lengths_to_offsets(pieces.value_lengths().to_numpy())
            ],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def ids(self) -> np.ndarray:
        """Numbers from 0 that are equal exactly for equal words of these texts."""
        return self.values.dictionary_encode().indices.to_numpy()

    def gram_hashes(self, width: int) -> np.ndarray:
        """For each word, a 64-bit hash of the ``width`` words from there on, or of as many as its text has."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            encoded.indices.to_numpy()
        ]
        last_words = self.bounds[1:][self.counts > 0] - 1
        grams = words
        for _ in range(width - 1):
            rest = np.roll(grams, -1)
            rest[last_words] = 0
            grams = words + mix_hashes(rest)
        return grams


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map in which every input bit affects every output bit."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the number of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each row that differs from the one before in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch between texts into stretches of a few megabytes, which bounds the working arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // _CHUNK_BYTES)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))
