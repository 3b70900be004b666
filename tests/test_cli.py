import json

import pytest

from postsift.cli import main
from postsift.plans.inputs import Inputs
from postsift.plans.registry import QUERIES
from tests.onnx_export import export_network


@pytest.fixture
def run(spark, capsys, data_root, tmp_path):
    def run_command(line):
        main(
            [
                arg.format(data=data_root / "sf0.001", out=tmp_path)
                for arg in line.split()
            ],
            spark,
        )
        return capsys.readouterr().out.strip()

    return run_command


def test_batch_stream_and_daily_commands_produce_same_reports(spark, run, tmp_path):
    model_args = "--weights {data}/model_vocab.parquet --replies {data}/extractor_replies.parquet"
    assert "posts=" in run(
        "crawl --pages {data}/search_pages.parquet --files {out}/files"
    )
    assert run("publish --files {out}/files --log {out}/log").endswith("messages sent")
    report_output = run(f"report --log {{out}}/log {model_args} --output {{out}}/batch")
    run(f"stream --log {{out}}/log {model_args} --output {{out}}/streamed")
    run(
        f"daily --pages {{data}}/search_pages.parquet --files {{out}}/files2 --log {{out}}/log2 {model_args} "
        "--output {out}/daily --since 2025-01-01 --day 2025-12-31"
    )
    report_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name in ("batch", "streamed", "daily")
    ]
    batch, streamed, daily = (
        sorted(df.drop("batch", "filed_under").collect(), key=str) for df in report_dfs
    )
    assert batch == streamed == daily != []
    assert report_output.startswith(
        f"ReportCounts(reports={len(batch)}, classifier_failures=0"
    )


def test_report_command_accepts_trained_model(spark, run):
    assert "accuracy" in run(
        "train disaster --labels {data}/post_labels.parquet --output {out}/model"
    )
    run(
        "report --log {data}/topic_messages.parquet --trained {out}/model "
        "--replies {data}/extractor_replies.parquet --table reports_of_trained_model"
    )
    assert not spark.table("reports_of_trained_model").isEmpty()


def test_stream_with_tuned_adapter_writes_to_catalog_table(
    spark, run, data_root, tmp_path
):
    export_network(Inputs(spark, str(data_root / "sf0.001")), tmp_path, with_head=False)
    assert "accuracy" in run(
        "tune --labels {data}/post_labels.parquet --base {out} --output {out}/adapter"
    )
    run("answers --replies {data}/extractor_replies.parquet --output {out}/answers")
    spark.read.parquet(
        str(data_root / "sf0.001" / "topic_messages.parquet")
    ).write.parquet(str(tmp_path / "log"))
    run(
        "stream --log {out}/log --base {out} --adapter {out}/adapter --answers {out}/answers "
        "--table reports_of_tuned_adapter --progress {out}/progress"
    )
    assert (
        not spark.table("reports_of_tuned_adapter")
        .filter("DISASTER != 'None'")
        .isEmpty()
    )


def test_layout_file_overrides_selectors(run, tmp_path):
    (tmp_path / "layout.json").write_text(
        json.dumps({"wrapper": {"tag": "table"}, "piece": {"tag": "td"}, "step": 1})
    )
    counts = run(
        "crawl --pages {data}/search_pages.parquet --files {out}/files --layout {out}/layout.json"
    )
    assert counts == "CrawlCounts(wrappers=0, posts=0)"


@pytest.mark.parametrize(
    "line",
    [
        "publish --files {out}/mistyped --log {out}/log",
        "report --log {out}/mistyped --weights {data}/model_vocab.parquet --output {out}/reports",
        "query decode_messages --data {out}/mistyped",
    ],
)
def test_missing_input_path_raises(run, line):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        run(line)


def test_queries_can_be_listed_and_run(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
    assert "returning_posts" in run("query new_and_repeated_posts --data {data}")
