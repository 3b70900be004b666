import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postsift.llm import queries
from postsift.llm.quality import (
    QualityModel,
    fit_quality_model,
    hash_ngrams,
    evaluate_quality,
    drop_low_quality_documents,
)
from postsift.llm.tables import read_texts, read_trusted_doc_ids
from tests.helpers import assert_rows, make_df, get_query_plan, read_table, collect_rows
from tests.llm.brute_force import quality_metrics
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_words,
    records,
    join_words,
    with_extra_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ZERO_WEIGHT_MODEL = QualityModel((0.0,))


def ids(spark, doc_ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def test_metrics_match_brute_force_on_edge_cases(spark):
    unique_words = [f"u{i}" for i in range(100)]
    texts = [
        "a b c a b c",
        "a a a a",
        "a b c d b c d e",
        "x\n\n \nx\nx \nx\r\n\n<#>",
        join_words(unique_words[:49]),
        join_words(unique_words[:50]),
        join_words(unique_words[:25], unique_words[25:75], unique_words[:25]),
        join_words(unique_words[:25], unique_words[25:74], unique_words[:25]),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    metrics_df = evaluate_quality(documents(spark, rows), ZERO_WEIGHT_MODEL).select(
        "doc_id", *METRIC_COLUMNS, ~F.col("kept")
    )
    assert_rows(
        metrics_df,
        [
            (doc_id, *quality_metrics(text), quality_metrics(text)[-1])
            for doc_id, text in rows
        ],
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (doc_id, *quality_metrics(text))
        for doc_id, text, *_ in read_table(data_dir, "documents")
    ]
    assert_rows(
        queries.quality_rules(spark, data_dir).select("doc_id", *METRIC_COLUMNS),
        expected,
    )


def test_scores_are_mean_multinomial_log_likelihood_ratios(spark):
    rows = [
        (doc_id, join_words(generate_words(doc_id, 30)) + " !!" * (doc_id % 3))
        for doc_id in range(12)
    ] + [(None, None)]
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df, ids(spark, [0, 3, 3, 6, None, 77]), buckets=64, prior=1.0
    )
    buckets_by_doc = dict(
        collect_rows(
            hash_ngrams(docs_df, 64, "doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list("bucket"))
        )
    ) | {None: ()}
    assert len(buckets_by_doc[1]) == 2 * 31
    raw_counts = Counter(sum(buckets_by_doc.values(), ()))
    target_counts = Counter(buckets_by_doc[0] + buckets_by_doc[3] + buckets_by_doc[6])
    weights = {
        bucket: math.log(
            (target_counts[bucket] + 1)
            / (raw_counts[bucket] * target_counts.total() / raw_counts.total() + 1)
        )
        for bucket in raw_counts
    }
    expected = {
        doc_id: sum(map(weights.get, buckets)) / max(1, len(buckets))
        for doc_id, buckets in buckets_by_doc.items()
    }
    assert dict(
        collect_rows(evaluate_quality(docs_df, model).select("doc_id", "log_ratio"))
    ) == pytest.approx(expected, abs=1e-4)


def test_classifies_held_out_documents_correctly(spark, data_dir):
    docs_df = read_texts(spark, data_dir, "documents")
    model = fit_quality_model(
        docs_df, read_trusted_doc_ids(spark, data_dir).filter("doc_id % 2 = 0")
    )
    predictions = dict(
        collect_rows(
            evaluate_quality(docs_df, model)
            .filter("not base_failed")
            .select("doc_id", "kept")
        )
    )
    confusion_matrix = Counter(
        (quality, predictions[doc_id])
        for doc_id, quality, _ in read_table(data_dir, "labels")
        if doc_id % 2 and doc_id in predictions
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[0, False] > 8
    assert confusion_matrix[1, False] == confusion_matrix[0, True] == 0


def test_model_is_neutral_without_training_data(spark):
    assert not any(
        fit_quality_model(
            documents(spark, edge_case_documents()), ids(spark, [])
        ).log_ratios
    )
    empty_df = documents(spark, [])
    assert (
        evaluate_quality(empty_df, fit_quality_model(empty_df, ids(spark, [1]))).count()
        == 0
    )


def test_preserves_extra_columns(spark):
    docs_df = with_extra_columns(
        documents(spark, edge_case_documents()), "KEPT", "bucket", "is_trusted"
    )
    model = fit_quality_model(
        docs_df, with_extra_columns(ids(spark, [9007]), "is_trusted")
    )
    scored_rows = records(evaluate_quality(docs_df, model))
    assert_extra_columns_preserved(scored_rows)
    assert {row["kept"] for row in scored_rows} == {True, False}
    filtered_df = drop_low_quality_documents(docs_df, ZERO_WEIGHT_MODEL)
    assert filtered_df.columns == docs_df.columns
    assert [row["KEPT"] for row in records(filtered_df)] == ["KEPT"] * 7


def test_scoring_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_query_plan(
        drop_low_quality_documents(documents(spark, [(1, "a")]), ZERO_WEIGHT_MODEL)
    )
    assert "Python" not in plan and "Exchange" not in plan
