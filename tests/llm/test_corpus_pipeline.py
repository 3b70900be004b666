import pytest

from corpus_pipeline import STAGES, run
from postsift.llm.tables import SCHEMAS, read_table
from postsift.sources import storage
from tests.helpers import make_df
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_near_duplicate,
    edge_case_documents,
    generate_words,
    records,
    join_words,
    with_extra_columns,
)

QUESTION = generate_words("question", 30)
CLEAN_DOCS = {doc_id: join_words(generate_words(doc_id, 200)) for doc_id in range(40)}
# The token below is a dummy value, not a real credential.
BAD_DOCS = {
    100: "too short",
    101: " ### ".join(generate_words("junk", 200)),
    102: CLEAN_DOCS[1],
    103: join_words(make_near_duplicate(CLEAN_DOCS[2].split(), 1, 2)),
    104: join_words(generate_words("leak", 100), make_near_duplicate(QUESTION, 2, 2)),
    105: join_words(generate_words("secret", 100)) + ' token = "made-up-token"',
}


def make_documents_df(spark, rows):
    return make_df(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, None, "src", len(text or "")) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, (CLEAN_DOCS | BAD_DOCS).items()).write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(
        spark, SCHEMAS["labels"], [(doc_id, 1, 0) for doc_id in range(20)]
    ).write.parquet(f"{path}/labels.parquet")
    make_df(spark, SCHEMAS["benchmark"], [(1, join_words(QUESTION))]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_content(spark, folder, tmp_path):
    docs_df, expected_ids = read_table(spark, folder, "documents"), set(
        CLEAN_DOCS | BAD_DOCS
    )
    for (name, stage), dropped_ids in zip(
        STAGES, [{100, 101}, {102, 103}, {104}, set()]
    ):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        docs_df, expected_ids = output_df, expected_ids - dropped_ids
        assert sorted(row["doc_id"] for row in records(docs_df)) == sorted(expected_ids)
    expected_texts = CLEAN_DOCS | {
        105: BAD_DOCS[105].replace("made-up-token", "<secret>")
    }
    assert {(row["text"], row["n_chars"]) for row in records(docs_df)} == {
        (text, len(text)) for text in expected_texts.values()
    }


def test_run_packs_retained_documents_and_cleans_up_intermediate_output(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(tmp_path))
    assert sorted(row["doc_id"] for row in records(run(spark, folder))) == [
        *CLEAN_DOCS,
        105,
    ]
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs_df = with_extra_columns(
        make_documents_df(spark, edge_case_documents()),
        "kept",
        "n_words",
        "overlaps",
        "component_id",
    )
    result_df = stage(spark, docs_df, folder)
    rows = records(result_df)
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert_extra_columns_preserved(rows)
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
