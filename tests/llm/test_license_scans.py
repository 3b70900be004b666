import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsift.llm import queries
from postsift.llm.license_rules import RULES, Rule
from postsift.llm.license_scans import Scanner, scan_licenses
from tests.helpers import assert_rows, read_table, collect_rows
from tests.llm.brute_force import scan_license_phrases
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    records,
    with_extra_columns,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA, not just CC BY": ["cc-by", "cc-by-nc-sa"],
    "Please cc by email.": [],
    "This is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    " * the GNU Lesser General\n * Public License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License": ["agpl"],
    "It is not licensed under the GPL, but GPLv3-compatible.": [],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0; see www.apache.org/licenses/LICENSE-2.0": [
        "apache-2.0"
    ],
    "Copyright (c) 2020 Nobody. ALL RIGHTS RESERVED. MIT License.": [
        "copyright",
        "mit",
        "reserved",
    ],
    "This photo is not in the public domain. Tous droits réservés.": ["reserved"],
    "Er kommt mit dem Zug, and the poet took artistic license.": [],
}


def test_assigns_most_specific_license_label(spark):
    docs_df = with_extra_columns(
        documents(spark, [*enumerate(NOTICES), *edge_case_documents()]),
        "score",
        "DETECTIONS",
    )
    scanned_rows = records(scan_licenses(docs_df))
    assert_extra_columns_preserved(scanned_rows)
    for row in scanned_rows:
        assert row["licenses"] == NOTICES.get(row["text"], [])
        assert 0 < row["score"] <= 1 if row["licenses"] else row["score"] == 0


@pytest.mark.parametrize("first", range(0, len(RULES), 20))
@settings(max_examples=30)
@given(data=st.data())
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 20]:
        text = data.draw(
            st.from_regex(rule.pattern.replace("[^ ]", "[a-z]"), fullmatch=True)
        )
        assert Scanner([rule]).scan(text.encode())[1], (rule, text)


def test_suppression_matches_pairwise_comparison():
    rng = random.Random(4)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [Rule(phrase, phrase, phrase, rng.randrange(3), 1.0) for phrase in phrases]
    for _ in range(200):
        _, detections = Scanner(rules).scan(" ".join(rng.choices("abc", k=25)).encode())
        accepted_spans = []
        for start, end, rule_index, *_, suppressed in sorted(
            detections, key=lambda d: (-rules[d[2]].priority, d[0] - d[1], d[2])
        ):
            should_suppress = any(
                left <= start
                and end <= right
                or priority > rules[rule_index].priority
                and left < end
                and start < right
                for left, right, priority in accepted_spans
            )
            assert suppressed == should_suppress
            accepted_spans += (
                [] if should_suppress else [(start, end, rules[rule_index].priority)]
            )


@pytest.fixture
def fragments_dir(spark, tmp_path):
    fragments = [
        "CC",
        "cc by",
        "BY",
        "nc",
        "general public",
        "License",
        "all rights",
        "reserved",
        "Écc",
        "lesser",
        "3",
    ]
    texts = [
        re.sub(
            " ",
            lambda _: rng.choice([" ", "-", "\n", "_", " ", ". "]),
            " ".join(rng.choices(fragments, k=60)),
        )
        for rng in map(random.Random, range(200))
    ]
    rows = [*enumerate([*texts, *NOTICES]), *edge_case_documents()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["data_dir", "fragments_dir"])
def test_query_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    actual = collect_rows(queries.license_scans(spark, path))
    assert_rows(
        [row[:6] for row in actual],
        [
            (row[0], *scan_license_phrases(row[1]))
            for row in read_table(path, "documents")
        ],
    )
    assert all(
        set(base_labels.split(",")) <= set(labels.split(","))
        for *_, base_labels, labels, _, _ in actual
        if base_labels
    )
    assert any(base_labels != labels for *_, base_labels, labels, _, _ in actual)


def test_handles_empty_input_and_empty_rule_set(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert Scanner([]).scan(b"MIT License") == (2, [])
