"""Tests that apply to every registered query."""

import pytest

from postsift.plans.classification import TRANSFORMER_FOLDER_CONF
from postsift.plans.inputs import Inputs
from postsift.plans.registry import QUERIES
from tests.onnx_export import export_network

ONE_ROW_PER_MODEL = ("evaluate_classifier", "calibrate_confidence")


@pytest.fixture(scope="module", autouse=True)
def transformer(spark, empty_dir, tmp_path_factory):
    model_dir = export_network(
        Inputs(spark, empty_dir), tmp_path_factory.mktemp("transformer")
    )
    spark.conf.set(TRANSFORMER_FOLDER_CONF, model_dir)
    yield
    spark.conf.unset(TRANSFORMER_FOLDER_CONF)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("query", QUERIES.values())
def test_query_handles_empty_tables(result_of, query, folder):
    assert len(result_of(query, folder)) == (
        2 if query.__name__ in ONE_ROW_PER_MODEL else 0
    )
