import random
from collections import Counter

import pytest

from postsift.llm import queries, substring_dedup
from postsift.llm.substring_dedup import (
    find_repeated_substrings,
    remove_repeated_substrings,
)
from tests.helpers import assert_rows, read_table, collect_rows
from tests.llm.brute_force import kept_text, find_duplicate_word_positions, sha256
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    heavily_duplicated_rows,
    edge_case_documents,
    generate_words,
    records,
    join_words,
    with_extra_columns,
    split_words,
)


def make_corpus():
    """Build documents from overlapping slices of shared passages, plus some with very small vocabularies."""
    rng = random.Random(11)
    passages = [generate_words(f"passage {i}", 150) for i in range(6)]
    rows = []
    for doc_id in range(60):
        excerpts = [
            rng.choice(passages)[rng.randrange(100) :][: rng.randrange(80)]
            for _ in range(3)
        ]
        rows.append(
            (
                doc_id,
                join_words(
                    excerpts[0],
                    generate_words(doc_id, rng.randrange(3)),
                    excerpts[1],
                    excerpts[2],
                ),
            )
        )
    rows += [
        (100 + i, join_words(generate_words(i, 200, vocabulary=3))) for i in range(10)
    ]
    return [
        *rows,
        (200, "a " * 35),
        (201, "b " * 36),
        (202, "c d " * 18),
        (203, join_words(generate_words("twice", 35) * 2)),
    ]


def assert_matches_brute_force(spark, rows, min_words, **options):
    deduplicated_rows = records(
        remove_repeated_substrings(
            with_extra_columns(documents(spark, rows), "spans", "start"),
            min_words,
            **options,
        )
    )
    assert_extra_columns_preserved(deduplicated_rows)
    expected = Counter()
    for (doc_id, text), removed in zip(
        rows, find_duplicate_word_positions(rows, min_words)
    ):
        starts = sorted(position for position in removed if position - 1 not in removed)
        ends = sorted(
            position + 1 for position in removed if position + 1 not in removed
        )
        expected[
            doc_id,
            len(split_words(text)),
            len(removed),
            tuple(zip(starts, ends)),
            sha256(kept_text(text, removed)),
        ] += 1
    assert expected == Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(tuple(span.values()) for span in row["spans"]),
            sha256(row["kept_text"]),
        )
        for row in deduplicated_rows
    )


@pytest.mark.parametrize(
    ("min_words", "max_anchor_copies"), [(35, 1024), (35, 3), (12, 1024), (1, 40)]
)
def test_removal_matches_brute_force(spark, min_words, max_anchor_copies):
    assert_matches_brute_force(
        spark,
        [*make_corpus(), *edge_case_documents()],
        min_words,
        max_anchor_copies=max_anchor_copies,
    )


def test_removal_without_broadcast_joins(spark, no_broadcasts):
    assert_matches_brute_force(spark, make_corpus(), 35)


def test_heavily_duplicated_rows_do_not_create_oversized_blocks(spark, monkeypatch):
    original_parse = substring_dedup._parse

    def parse_with_size_limit(block, min_words):
        if len(block) >= 200:
            raise MemoryError
        return original_parse(block, min_words)

    monkeypatch.setattr(substring_dedup, "_parse", parse_with_size_limit)
    assert_matches_brute_force(
        spark, [*make_corpus()[:20], *heavily_duplicated_rows()], 35
    )


def test_finds_match_across_factor_boundary(spark):
    words = [f"u{i}" for i in range(45)]
    rows = [
        (1, join_words(words)),
        (2, join_words(words[:40])),
        (3, join_words(words[10:])),
    ]
    assert_rows(
        remove_repeated_substrings(documents(spark, rows)).select(
            "doc_id", "n_removed"
        ),
        [(1, 45), (2, 40), (3, 35)],
    )


@pytest.mark.parametrize("max_anchor_copies", [1024, 4])
def test_every_factor_matches_its_source_span(spark, max_anchor_copies):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in make_corpus()}
    factors = collect_rows(
        find_repeated_substrings(
            documents(spark, make_corpus()), max_anchor_copies=max_anchor_copies
        )
    )
    assert max(factor[2] for factor in factors) > 35
    for doc_id, start, length, source_id, source_start in factors:
        assert (doc_id, start) != (source_id, source_start) and 35 <= length <= len(
            words_by_doc[doc_id]
        ) - start
        assert (
            words_by_doc[doc_id][start : start + length]
            == words_by_doc[source_id][source_start : source_start + length]
        )


def test_query_matches_brute_force(spark, data_dir):
    rows = [row[:2] for row in read_table(data_dir, "documents")]
    expected = [
        (doc_id, len(split_words(text)), len(removed), sha256(kept_text(text, removed)))
        for (doc_id, text), removed in zip(
            rows, find_duplicate_word_positions(rows, 35)
        )
    ]
    assert_rows(queries.substring_dedup(spark, data_dir), expected)


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    assert_matches_brute_force(spark, [(1, None), (2, "")], 35)
