"""Tests for model training and evaluation on holdout data."""

from collections import Counter, defaultdict
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.functions import scores
from postsift.jobs import training
from postsift.models.adapter import MATRICES, build_adapted_model
from postsift.models.base_model import BaseModel
from postsift.models.linear import LinearModel
from postsift.models.place_tagger import PlaceTagger
from postsift.models.tuning import fine_tune, compute_gradients
from postsift.models.type_model import TypeModel
from postsift.operators.classify import classify, score
from postsift.operators.evaluation import filter_valid_labels
from postsift.operators.themes import NO_CLUSTER, cluster_by_theme
from postsift.plans import analytics_sql, learning
from postsift.plans.inputs import Inputs
from tests.helpers import (
    assert_rows,
    may_timestamp,
    make_df,
    make_message_rows,
    read_table,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.onnx_export import export_network


def holdout_texts(data_dir, typed_only=False):
    return {
        label_id: text
        for label_id, _, text, is_disaster, disaster_type, _, holdout in read_table(
            data_dir, "post_labels"
        )
        if holdout
        and (not typed_only or (is_disaster == 1 and None not in (text, disaster_type)))
    }


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.80), ("sf0.1", 0.88)])
@pytest.mark.parametrize(
    "query", [learning.train_disaster_classifier, learning.fine_tune_adapter]
)
def test_disaster_accuracy(spark, data_root, query, scale, accuracy):
    texts = holdout_texts(data_root / scale)
    result = collect_rows(
        query(spark, str(data_root / scale)).select(
            "label_id", "is_disaster", "prediction", "confidence"
        )
    )
    assert sorted(row[0] for row in result) == sorted(texts)
    assert (
        mean(
            label == prediction for _, label, prediction, _ in result if label in (0, 1)
        )
        >= accuracy
    )
    for label_id, _, prediction, confidence in result:
        assert (
            0.5 <= confidence <= 1
            if (texts[label_id] or "").strip()
            else (prediction, confidence) == (0, 0)
        )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.50), ("sf0.1", 0.83)])
def test_type_accuracy(spark, data_root, scale, accuracy):
    result = collect_rows(learning.train_type_classifier(spark, str(data_root / scale)))
    assert sorted(row[0] for row in result) == sorted(
        holdout_texts(data_root / scale, typed_only=True)
    )
    assert mean(label == predicted for _, label, predicted in result) >= accuracy


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.70), ("sf0.1", 0.85)])
def test_place_accuracy(spark, data_root, scale, accuracy):
    texts = holdout_texts(data_root / scale, typed_only=True)
    result = collect_rows(learning.train_location_tagger(spark, str(data_root / scale)))
    assert sorted(row[0] for row in result) == sorted(texts)
    assert all(
        place is None or (place and place in texts[label_id])
        for label_id, _, place in result
    )
    assert (
        mean(
            (label or "").lower() == (place or "").lower() for _, label, place in result
        )
        >= accuracy
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_disaster_classifier,
        training.train_type_classifier,
        training.train_location_tagger,
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, data_dir, tmp_path, job
):
    labels = Inputs(spark, data_dir).table("post_labels")
    mislabeled_holdout = labels.withColumns(
        {
            "label_id": -F.col("label_id"),
            "holdout": F.lit(True),
            "is_disaster": F.lit(1),
            "disaster_type": F.lit("picnic"),
            "place_name": F.lit("the"),
        }
    )
    baseline = job(labels, str(tmp_path / "plain"))
    perturbed = job(
        labels.unionByName(mislabeled_holdout).repartition(5),
        str(tmp_path / "disturbed"),
    )
    assert_rows(
        perturbed.predictions.filter("label_id > 0"),
        collect_rows(baseline.predictions),
        tolerance=0,
    )
    assert baseline.measures and all(
        0 <= value <= 1 for value in baseline.measures.values()
    )


def test_trained_models_handle_long_mixed_case_text(spark):
    examples = [
        (f"flood in {place} today", 1, "flood", place)
        for place in ("Ash", "Elm", "Port Oak", "Port Yew")
    ]
    examples = (examples + [("quake today", 0, "quake", None)] * 5) * 5
    labels = make_df(
        spark,
        "text string, is_disaster int, disaster_type string, place_name string",
        examples,
    )
    post = make_df(
        spark, "text string", [("today " * 2000 + "FLOOD in Port Fir today",)]
    )
    assert classify(post, LinearModel.train(labels)).first().prediction == 1
    assert TypeModel.train(labels).predict(post).first().predicted_type == "flood"
    assert PlaceTagger.train(labels).predict(post).first().predicted_place == "Port Fir"


@pytest.mark.parametrize(
    ("examples", "prediction", "predicted_type"),
    [
        ([], 0, None),
        ([("flood", 1, "flood", None)] * 2, 1, "flood"),
        (
            [("1", 1, "storm", None), ("2", 1, "storm", None), ("3", 0, "flood", None)],
            1,
            "storm",
        ),
    ],
)
def test_degenerate_training_data_falls_back_to_majority_class(
    spark, examples, prediction, predicted_type
):
    labels = make_df(
        spark,
        "text string, is_disaster int, disaster_type string, place_name string",
        examples,
    )
    post = make_df(spark, "text string", [("anything",)])
    assert classify(post, LinearModel.train(labels)).first().prediction == prediction
    assert (
        TypeModel.train(labels).predict(post).first().predicted_type == predicted_type
    )
    assert PlaceTagger.train(labels).predict(post).first().predicted_place is None


def test_self_trained_reports_match_holdout_labels_without_leakage(
    spark, data_dir, tmp_path
):
    labels = read_table(data_dir, "post_labels")
    holdout_by_id = {
        str(label_id): example for label_id, _, *example, holdout in labels if holdout
    }
    messages = make_message_rows(
        (key, text, may_timestamp(1)) for key, (text, *_) in holdout_by_id.items()
    )
    mislabeled_holdout = [
        (*row[:3], 1 - (row[3] or 0), "picnic", "the", True) for row in labels
    ]
    input_dir = write_tables(
        tmp_path,
        {"post_labels": labels + mislabeled_holdout * 3, "topic_messages": messages},
    )
    reported = {
        key: (disaster_type, place)
        for key, _, disaster_type, place, *_ in collect_rows(
            learning.self_trained_reports(spark, input_dir)
        )
    }

    assert (
        mean(
            (key in reported) == label
            for key, (_, label, *_) in holdout_by_id.items()
            if label is not None
        )
        >= 0.8
    )
    pairs = [
        (reported[key], (disaster_type, place))
        for key, (_, _, disaster_type, place) in holdout_by_id.items()
        if disaster_type and key in reported
    ]
    assert mean(predicted[0] == expected[0] for predicted, expected in pairs) >= 0.7
    assert (
        mean(
            predicted[1].lower() == str(expected[1]).lower()
            for predicted, expected in pairs
        )
        >= 0.7
    )


def test_models_learn_non_latin_and_single_occurrence_words(spark, either_join):
    examples = [
        ("Наводнение затопило город", 1, "flood"),
        ("Вкусный пирог", 0, "none"),
        ("地震 発生", 1, "quake"),
    ]
    labels = make_df(
        spark,
        "text string, is_disaster int, disaster_type string",
        examples * 5 + [("Ωκεανός", 1, "flood")],
    )
    texts = ["НАВОДНЕНИЕ", "пирог вкусный", "地震 発生", "ωκεανός", "unseen"]
    posts = make_df(spark, "text string", list(zip(texts)))
    flood_margin, pie_margin, quake_margin, seen_once_margin, unseen_margin = map(
        dict(collect_rows(score(posts, LinearModel.train(labels)))).get, texts
    )
    assert (
        pie_margin < 0 < min(flood_margin, quake_margin)
        and seen_once_margin > unseen_margin
    )
    types = dict(collect_rows(TypeModel.train(labels).predict(posts)))
    assert [types[text] for text in texts[:3]] == ["flood", "none", "quake"]


def test_type_model_supports_hundreds_of_classes(spark):
    examples = [(f"word{i} today", f"type {i}") for i in range(300)]
    labels = make_df(spark, "text string, disaster_type string", examples * 4)
    assert (
        TypeModel.train(labels)
        .predict(labels)
        .filter("predicted_type != disaster_type")
        .isEmpty()
    )


def test_adapter_gradients_match_finite_differences(spark, odd_dir):
    (base, adapter), rng = Inputs(
        spark, odd_dir
    ).base_and_adapter(), np.random.default_rng(0)
    x = rng.normal(size=(9, 16)) / 20
    adapter_x = rng.normal(size=(9, 16)) / 20
    y = rng.integers(2, size=9)
    layer = base.load().layer

    def compute_loss(weights):
        logits = (
            np.maximum(x @ layer.T + 4 * adapter_x @ (weights.up @ weights.down).T, 0)
            @ weights.head.T
        )
        return np.mean(np.logaddexp(*logits.T) - logits[np.arange(9), y])

    for name, gradient in compute_gradients(layer, adapter, x, adapter_x, y).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        loss_delta = compute_loss(
            replace(adapter, **{name: getattr(adapter, name) + perturbation})
        ) - compute_loss(adapter)
        assert loss_delta == pytest.approx(np.sum(gradient * perturbation), rel=1e-3)


def test_fine_tuning_lowers_holdout_loss_and_is_independent_of_partitioning(
    spark, data_root
):
    data = Inputs(spark, str(data_root / "sf0.1"))
    (base, adapter), labels = data.base_and_adapter(), filter_valid_labels(
        data.table("post_labels")
    )

    def compute_holdout_loss(weights):
        signed_margin = F.col("margin") * (2 * F.col("is_disaster") - 1)
        scored = score(labels.filter("holdout"), build_adapted_model(base, weights))
        return scored.agg(F.avg(scores.log_loss(signed_margin))).first()[0]

    tuned, tuned_repartitioned = (
        fine_tune(
            base, adapter, labels.filter("NOT holdout").repartition(num_partitions)
        )
        for num_partitions in (1, 5)
    )
    assert compute_holdout_loss(tuned) < compute_holdout_loss(adapter)
    assert tuned.down.shape == (8, 16)
    assert all(
        np.array_equal(getattr(tuned, name), getattr(tuned_repartitioned, name))
        for name in MATRICES
    )


def test_fine_tuning_with_onnx_encoder_recovers_from_negated_head(
    spark, data_dir, tmp_path
):
    data = Inputs(spark, data_dir)
    _, adapter = data.base_and_adapter()
    base = BaseModel(export_network(data, tmp_path, with_head=False))
    negated_adapter = replace(adapter, head=-adapter.head)
    metrics = training.tune_adapter(
        data.table("post_labels"), base, negated_adapter, str(tmp_path / "adapter")
    ).measures
    assert metrics["previous_accuracy"] < 0.2 and metrics["accuracy"] > 0.85


def test_fine_tuning_without_training_rows_leaves_predictions_unchanged(
    spark, odd_dir, tmp_path
):
    data = Inputs(spark, odd_dir)
    labels = data.table("post_labels").filter("holdout")
    result = training.tune_adapter(
        labels, *data.base_and_adapter(), str(tmp_path / "adapter")
    )
    assert all(row[2:4] == row[4:] for row in collect_rows(result.predictions))
    assert result.measures["accuracy"] == result.measures["previous_accuracy"] > 0


def test_clustering_separates_distinct_themes(spark):
    themes = [
        "sinkhole swallowed the road",
        "locusts ate the harvest",
        "my haircut is the worst",
    ]
    tweets = [(f"{theme} {i}", theme) for theme in themes for i in range(20)] * 2
    clustered = cluster_by_theme(
        make_df(spark, "tweet string, theme string", tweets), count=3
    )
    summary = collect_rows(
        clustered.select("theme", "cluster", "top_terms", "cluster_reports").distinct()
    )
    assert len(summary) == len({cluster for _, cluster, _, _ in summary}) == 3
    assert all(
        theme.split()[-1] in terms and size == 40 for theme, _, terms, size in summary
    )


def test_small_corpus_of_rare_words_yields_requested_clusters(spark):
    clustered = cluster_by_theme(
        make_df(spark, "tweet string", [("sinkhole",), ("locusts",), ("оползень",)]),
        count=3,
    )
    assert_rows(
        clustered.select("tweet", "top_terms"),
        [(word, word) for word in ("sinkhole", "locusts", "оползень")],
    )


@pytest.mark.parametrize("shared_word", ["", "same"])
def test_texts_without_informative_terms_are_not_clustered(spark, shared_word):
    clustered = cluster_by_theme(
        make_df(spark, "tweet string", [(f"{shared_word} {i}",) for i in range(20)])
    )
    assert_rows(clustered.drop("tweet"), [(NO_CLUSTER, None, 20)] * 20)


def test_each_untyped_report_is_assigned_to_one_cluster(spark, each_dir):
    result = learning.cluster_untyped_reports(spark, each_dir)
    all_reports = collect_rows(run_sql(analytics_sql.DISASTER_TYPES, each_dir))
    untyped = [row for row in all_reports if row[3] in ("unknown", "other")]
    assert_rows(
        result.select("id", "processing_timestamp", "disaster", "disaster_type"),
        untyped,
    )
    rows = collect_rows(result.select("tweet", "cluster", "cluster_reports"))
    clusters_by_tweet = defaultdict(set)
    sizes = Counter(cluster for _, cluster, _ in rows)
    for tweet, cluster, size in rows:
        clusters_by_tweet[tweet].add(cluster)
        assert size == sizes[cluster]
    assert all(len(clusters) == 1 for clusters in clusters_by_tweet.values())
