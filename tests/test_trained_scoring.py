"""Tests for scoring with trained models, using manually specified weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.functions.text import hashed_words
from postsift.models.linear import LinearModel
from postsift.models.offline import TrainedModelExtractor
from postsift.models.place_tagger import TAGGER_REGRESSION, PlaceTagger
from postsift.models.regression import feature_bucket
from postsift.models.saving import create_vector_table
from postsift.models.type_model import TypeModel
from postsift.models.vocabulary import Vocabulary
from postsift.operators.classify import filter_positive_posts
from tests.helpers import assert_rows, make_df, get_query_plan


def make_hashed_vocabulary(spark, word_vectors):
    buckets = (
        spark.range(1).select(hashed_words(F.lit(" ".join(word_vectors)))).first()[0]
    )
    weights = np.array(list(word_vectors.values()), float)
    return Vocabulary(
        create_vector_table(spark, buckets, weights), weights.shape[1], hashed=True
    )


def make_tagger(spark, word_weights):
    """Build a place tagger that scores each token without context features."""
    weights = np.zeros(TAGGER_REGRESSION.features)
    buckets_df = spark.range(1).select(
        [
            feature_bucket(F.hash(F.lit(0), F.lit(word)), len(weights))
            for word in word_weights
        ]
    )
    weights[list(buckets_df.first())] = list(word_weights.values())
    return PlaceTagger(weights, bias=-1.0)


def test_trained_models_score_without_python_udfs_or_shuffles(spark):
    classifier = LinearModel(
        make_hashed_vocabulary(spark, {"flood": [2], "quake": [2]}), max_tokens=None
    )
    type_model = TypeModel(
        make_hashed_vocabulary(spark, {"flood": [1, 0], "quake": [0, 1]}),
        ["flood", "quake"],
        [0.0, 0.0],
    )
    posts_df = make_df(
        spark,
        "text string",
        [("Flood in Ash",), ("a quake",), ("pie in Ash",), (None,)],
    )
    extracted_df = TrainedModelExtractor(
        type_model, make_tagger(spark, {"ash": 2})
    ).extract(filter_positive_posts(posts_df, classifier))

    plan = get_query_plan(extracted_df)
    assert "EvalPython" not in plan and "Exchange" not in plan
    # The weights must not be copied into each row or printed in full in the query plan.
    assert "_weights#" not in plan and len(plan) < 100_000
    expected = [("Flood in Ash", "flood", "Ash"), ("a quake", "quake", "None")]
    assert_rows(extracted_df.select("text", "disaster", "location"), expected)


@pytest.mark.parametrize(
    ("max_tokens", "distinct", "sums"),
    [
        (None, True, ([1, 2], 5, 5, 4)),
        (None, False, ([2, 2], 5, 5, 4)),
        (3, False, ([2, 0], 5, 3, 2)),
    ],
)
def test_sums_over_hashed_words(spark, either_join, max_tokens, distinct, sums):
    vocabulary = make_hashed_vocabulary(
        spark, {"flood": [1, 0], "地震": [0, 2], "the": [0, 0]}
    )
    expected = {
        "Flood, unseen flood: the 地震": sums,
        "?!": ([0, 0], 0, 0, 0),
        None: None,
    }
    posts_df = make_df(spark, "text string", list(zip(expected)))
    assert (
        dict(
            vocabulary.with_sums(
                posts_df, F.col("text"), "sums", max_tokens, distinct
            ).collect()
        )
        == expected
    )


def test_tagger_selects_first_highest_scoring_span(spark):
    tagger = make_tagger(spark, {"ash": 2, "elm": 2, "oak": 2.5, "yew": 3, "even": 1})
    expected = [
        ("Oak or Ash  Elm", "Ash  Elm"),
        ("Ash Elm or Yew", "Ash Elm"),
        ("near Yew or Ash Elm", "Yew"),
        ("Ash even Elm", "Ash"),
        ("not even here", None),
        ("", None),
        (None, None),
    ]
    assert_rows(
        tagger.predict(
            make_df(spark, "text string", [(text,) for text, _ in expected])
        ),
        expected,
    )
