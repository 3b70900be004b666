import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from postsift.functions import scores
from postsift.functions.text import is_blank, strip
from postsift.models.adapter import Adapter, build_adapted_model
from postsift.models.base_model import BaseModel
from postsift.models.batched import BatchModel, score_texts
from postsift.models.transformer import load_transformer, build_transformer_model
from postsift.models.vocabulary import split_letter_runs
from postsift.operators.classify import classify
from postsift.plans import classification, classification_sql
from postsift.plans.inputs import Inputs
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_flood_model,
    make_df,
    collect_rows,
)
from tests.onnx_export import (
    DOUBLE,
    INT32,
    INT64,
    WORD_PIECES,
    export_network,
    export_piece_counter,
)

CHARACTERS = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
]


def make_texts_df(spark, texts):
    return make_df(spark, "text string", [(text,) for text in texts])


def assert_tokens_match_regex(texts, array):
    actual = [tokens or [] for tokens in split_letter_runs(array).to_pylist()]
    assert actual == [re.findall("[a-z]+", (text or "").lower()) for text in texts]


@given(
    st.lists(st.none() | st.text() | st.text("aB İ\u212aé-")),
    st.sampled_from([pa.string(), pa.large_string()]),
)
def test_batch_tokenization_matches_regex(texts, arrow_type):
    assert_tokens_match_regex(texts[1:], pa.array(texts, arrow_type)[1:])


def test_lowercasing_matches_python_for_all_characters():
    texts = [f"a{char}B" for char in CHARACTERS]
    assert_tokens_match_regex(texts, pa.array(texts))


def test_whitespace_handling_matches_python_strip(spark):
    texts = [
        text
        for char in CHARACTERS[:0x3100]
        for text in (char, f"{char}a{char}b{char}{char}")
    ]
    df = make_texts_df(spark, texts)
    actual = df.select("text", strip(df.text), is_blank(df.text))
    assert_rows(actual, [(text, text.strip(), not text.strip()) for text in texts])


def test_prediction_and_confidence_use_most_likely_class(spark):
    cases = [
        (0.0, 0, 0.5),
        (1.0, 1, 0.7311),
        (-3.0, 0, 0.9526),
        (1e6, 1, 1.0),
        (-1e6, 0, 1.0),
        (None, 0, 0.0),
    ]
    df = make_df(spark, "margin double", [case[:1] for case in cases])
    assert (
        collect_rows(
            df.select(
                "margin", scores.prediction(df.margin), scores.confidence(df.margin)
            )
        )
        == cases
    )


def test_linear_model_predictions(spark, either_join):
    expected = [
        (None, 0, 0.0, "blank"),
        ("\xa0\x1c", 0, 0.0, "blank"),
        ("123", 0, 0.6225, "ok"),
        ("floods", 0, 0.6225, "ok"),
        ("FLOOD, flood!", 1, 0.8176, "ok"),
        ("éflood1", 1, 0.8176, "ok"),
        ("x " * 509 + "flood", 1, 0.8176, "ok"),
        ("x " * 510 + "flood", 0, 0.6225, "ok"),
    ] * 2
    assert_rows(
        classify(
            make_texts_df(spark, [row[0] for row in expected]), make_flood_model(spark)
        ),
        expected,
    )


@pytest.mark.parametrize("texts", [[None], ["1"]])
def test_classifies_batch_without_tokens(spark, texts):
    assert (
        classify(make_texts_df(spark, texts), make_flood_model(spark))
        .first()
        .prediction
        == 0
    )


def test_scoring_error_is_isolated_to_failing_row(spark):
    def predict(texts):
        if not all(text.strip() for text in texts):
            raise SystemExit("Blank text reached the model.")
        return [[1000, 1000 + float(text)] for text in texts]

    posts = make_texts_df(spark, ["1", "oops", "-3", "nan", " ", None]).coalesce(1)
    assert collect_rows(classify(posts, BatchModel(lambda: predict)).drop("text")) == [
        (1, 0.7311, "ok"),
        (0, 0.0, "error"),
        (0, 0.9526, "ok"),
        (0, 0.0, "error"),
        (0, 0.0, "blank"),
        (0, 0.0, "blank"),
    ]


def test_score_texts_deduplicates_and_batches_by_length():
    batches = []

    def predict(texts):
        batches.append(texts)
        return np.zeros((len(texts), 2))

    assert score_texts(
        predict, ["aaaa", "b", None, "ccc", "b", "dd"], batch_size=2
    ) == [0, 0, None, 0, 0, 0]
    assert sorted(batches) == [["b", "dd"], ["ccc", "aaaa"]]


def test_score_texts_raises_on_wrong_class_count():
    with pytest.raises(ValueError, match="two logits"):
        score_texts(lambda texts: np.zeros((len(texts), 3)), ["a"], batch_size=2)


def test_model_load_error_fails_job(spark, tmp_path):
    with pytest.raises(PythonException, match="No such file"):
        classify(
            make_texts_df(spark, ["a"]), build_transformer_model(str(tmp_path))
        ).collect()


def test_onnx_predictions_match_source_network(spark, each_dir, tmp_path):
    model_dir = export_network(Inputs(spark, each_dir), tmp_path)
    predictions = classification.classify_posts_transformer(spark, each_dir, model_dir)
    assert_matches_sql(predictions, classification_sql.NETWORK_PREDICTIONS, each_dir)


@pytest.mark.parametrize("input_type", [INT64, INT32])
def test_word_pieces_are_lowercased_padded_and_truncated_to_512(tmp_path, input_type):
    predict = load_transformer(export_piece_counter(tmp_path, input_type))
    counts = predict(["The FLOODING!", "floods " * 300 + "the"])
    assert [
        {piece: count for piece, count in zip(WORD_PIECES, row) if count}
        for row in counts
    ] == [
        {"[CLS]": 1, "the": 1, "flood": 1, "##ing": 1, "[UNK]": 1, "[SEP]": 1},
        {"[CLS]": 1, "flood": 255, "##s": 255, "[SEP]": 1},
    ]


@pytest.mark.parametrize("fault", [{"attention_mask": DOUBLE}, {"position_ids": INT64}])
def test_load_transformer_rejects_unsupported_inputs(tmp_path, fault):
    with pytest.raises(ValueError, match="can be supplied"):
        load_transformer(export_piece_counter(tmp_path, **fault))


def test_adapter_on_onnx_encoder_matches_sql(spark, each_dir, tmp_path):
    inputs = Inputs(spark, each_dir)
    model = build_adapted_model(
        BaseModel(export_network(inputs, tmp_path, with_head=False)),
        inputs.base_and_adapter()[1],
    )
    assert_matches_sql(
        classify(inputs.table("daily_posts"), model),
        classification_sql.NETWORK_PREDICTIONS,
        each_dir,
    )


def test_adapter_incompatible_with_base_model_fails_job(spark, odd_dir):
    base, _ = Inputs(spark, odd_dir).base_and_adapter()
    with pytest.raises(PythonException, match="does not fit"):
        classify(
            make_texts_df(spark, ["a"]),
            build_adapted_model(base, Adapter.untrained(np.eye(3))),
        ).collect()
