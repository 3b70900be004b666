import os
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsift.llm import queries
from postsift.llm.packing import (
    BUCKETS,
    MAX_LENGTH,
    TOKEN_BUDGET,
    find_optimal_boundaries,
    pack_sequences,
)
from postsift.llm.tokens import (
    DEFAULT_RANKS,
    count_batch_tokens,
    load_encoding,
    token_count,
)
from tests.helpers import assert_rows, make_df, read_table, collect_rows
from tests.llm.samples import documents, edge_case_documents, with_extra_columns


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS).read_bytes()
    )


def total_padding(histogram, boundaries):
    return sum(
        count * (min(bound for bound in boundaries if bound >= length) - length)
        for length, count in histogram.items()
    )


def assert_valid_packing(rows, doc_lengths, max_length, num_buckets, token_budget):
    expected = [
        (doc_id, start, min(max_length, length + 1 - start))
        for doc_id, length in doc_lengths
        for start in range(0, length + 1, max_length)
    ]
    assert_rows([row[:3] for row in rows], expected)
    histogram = Counter(row[2] for row in rows)
    assert sum(row[4] for row in rows) == total_padding(
        histogram, find_optimal_boundaries(histogram, num_buckets)
    )
    batches = defaultdict(list)
    for _, _, length, bucket, padding, batch, slot in rows:
        assert padding == bucket - length >= 0
        batches[batch, bucket].append(slot)
    assert sorted(batch for batch, _ in batches) == list(range(len(batches)))
    for (batch, bucket), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * bucket <= token_budget
        )
        assert (len(slots) + 1) * bucket > token_budget or (
            batch + 1,
            bucket,
        ) not in batches


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = [
        (*subset, longest)
        for count in range(num_buckets)
        for subset in combinations(shorter, count)
    ]
    optimal = find_optimal_boundaries(histogram, num_buckets)
    assert len(optimal) <= num_buckets and total_padding(histogram, optimal) == min(
        total_padding(histogram, candidate) for candidate in candidates
    )


@given(
    st.lists(
        st.none() | st.text(" \n\t  \x1cab'sé1.😀", max_size=25) | st.text(max_size=10),
        max_size=8,
    )
)
def test_batch_token_counts_match_tokenizer(encoding, texts):
    counts = count_batch_tokens(
        pa.array(["skipped", *texts], pa.string())[1:], encoding
    )
    assert counts.tolist() == [
        len(encoding.encode_ordinary(text or "")) for text in texts
    ]


def test_token_count_is_exact_for_long_text_without_spaces(encoding):
    text = "天气很好。<|endoftext|>" * 2000
    assert count_batch_tokens(pa.array([text]), encoding)[0] == len(
        encoding.encode_ordinary(text)
    )


def test_handles_skewed_lengths_duplicates_and_nulls(spark):
    doc_lengths = [
        (doc_id, 17 if doc_id % 3 == 0 else doc_id * 7 % 150) for doc_id in range(900)
    ]
    doc_lengths += [(None, 5)] * 300 + [(1, 63), (1, 64), (2, None)]
    docs_df = with_extra_columns(
        make_df(spark, "doc_id bigint, n_tokens bigint", doc_lengths),
        "bucket",
        "first_token",
    )
    packed_rows = collect_rows(pack_sequences(docs_df, F.col("n_tokens"), 64, 4, 256))
    assert_valid_packing(
        packed_rows,
        [(doc_id, length or 0) for doc_id, length in doc_lengths],
        64,
        4,
        256,
    )
    assert_rows(
        pack_sequences(docs_df.repartition(5), F.col("n_tokens"), 64, 4, 256),
        packed_rows,
    )


def test_handles_edge_cases_and_empty_input(spark):
    packed_rows = collect_rows(
        pack_sequences(
            documents(spark, edge_case_documents()), token_count(spark, F.col("text"))
        )
    )
    assert Counter(row[0] for row in packed_rows if row[1] == 0) == Counter(
        doc_id for doc_id, _ in edge_case_documents()
    )
    assert (
        pack_sequences(
            documents(spark, []), token_count(spark, F.col("text"))
        ).collect()
        == []
    )


def test_query_packs_every_token(spark, data_dir, encoding):
    doc_lengths = [
        (doc_id, len(encoding.encode_ordinary(text)))
        for doc_id, text, *_ in read_table(data_dir, "documents")
    ]
    assert_valid_packing(
        collect_rows(queries.packing(spark, data_dir)),
        doc_lengths,
        MAX_LENGTH,
        BUCKETS,
        TOKEN_BUDGET,
    )
