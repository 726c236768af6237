"""End-to-end CLI tests, from argument parsing to output files."""

import pytest

from millrace.cli import COMMANDS, main, models
from millrace.cli.locations import open_table, open_topic
from millrace.models.stand_ins import EchoEndpoint
from millrace.sources.topics import KafkaTopic
from millrace.tables.iceberg import IcebergTable
from tests.helpers import write_files
from tests.samples import flow_file, lz4


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a function that runs a CLI command and returns its stdout. ``@`` expands to a temporary directory."""
    monkeypatch.setattr("millrace.cli.start_session", lambda: spark)

    def run_command(command_line: str) -> str:
        main(command_line.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_flow_pipeline_end_to_end(run, spark, tmp_path):
    run("generate-flows --rows 50 --output @csv")
    run("convert-flows --csv-file @csv --parquet-output @parquet")
    run(
        "watch-flows --folder @csv --parquet-output @streamed --checkpoint @checkpoint --drain"
    )
    converted_df, streamed_df = (
        spark.read.parquet(str(tmp_path / name)).dropna()
        for name in ("parquet", "streamed")
    )
    assert converted_df.intersect(streamed_df).count() == 50
    assert "decimal(20,0)" in run("profile --path @parquet")
    assert "copied" in run(
        "upload-tree --source @parquet --target @store --prefix raw/flows"
    )
    assert "flows/_SUCCESS" in run("list-objects --root @store --show 100")
    assert "added" in run("sync-stores --source @store --target @mirror")


def test_payment_pipeline_end_to_end(run, spark, tmp_path):
    topic = "--broker @broker --topic payments"
    table = "--warehouse @warehouse --table sales.ingest"
    for seed in (1, 2):
        assert "100 messages sent" in run(f"produce-payments {topic} --seed {seed}")
        run(f"ingest-payments {topic} {table} --checkpoint @checkpoint --drain")
    assert run(f"show-snapshots {table}").count("append") == 2
    run(f"read-table {table} --snapshot-id 2 --save @first")
    run(
        "migrate-payments --warehouse @warehouse --source-table sales.ingest --working-table flagged --save @flagged"
    )
    assert spark.read.parquet(str(tmp_path / "first")).count() == 100
    assert (
        spark.read.parquet(str(tmp_path / "flagged"))
        .filter("(highval <=> 'Y') = (amount > 400000)")
        .count()
        == 200
    )
    output = run(
        f"follow-payments --view preview {topic} --warehouse @warehouse --table p --checkpoint @other --drain"
    )
    assert "amount: integer" in output and "..." in output


def test_archive_pipeline_end_to_end(run, tmp_path):
    write_files(tmp_path / "packed", {"probe/a.lz4": lz4(flow_file(3))})
    assert "probe/a.csv" in run(
        "extract-archives --folder @packed --output-folder @csv"
    )
    assert (
        run(
            "load-archives --folder @packed --parquet-output @out --broken-output @broken"
        ).count("probe/a.lz4")
        == 3
    )
    assert "probe/a.csv" in run(
        "convert-flow-files --input-folder @csv --output-folder @each"
    )
    assert "bigint" in run("inspect-csv --path @csv")
    assert "10.0.0.2" in run(
        "transfer --source @csv --source-format csv --target @orc --target-format orc"
    )
    assert "h0,h1" in run("read-objects --root @csv")


def test_run_route_with_inspection_and_maintenance_commands(run, small_dir):
    topic, warehouse = "--broker @broker --topic payments", "--warehouse @warehouse"
    assert "400 messages sent" in run(
        f"publish-payments --payments {small_dir}/payments.parquet {topic}"
    )
    assert "Y|" in run(
        f"run-route --payments {small_dir}/payments.parquet {topic} {warehouse} --checkpoint @first"
    )
    assert "overwrite" in run(f"show-history {warehouse} --table payments.flagged")
    assert "added" in run(
        f"show-changes {warehouse} --table payments.flagged --earlier-id 1 --later-id 4 --show 999"
    )
    assert "high_offset" in run(f"show-offsets {topic}")
    assert "new_messages" in run(
        f"consume-payments {topic} --landing-folder @landing --state-folder @state"
    )
    run(f"compact-table {warehouse} --table payments.ingest")
    assert "stored_bytes" in run(
        f"maintain-table {warehouse} --table payments.flagged --keep-snapshots 1"
    )
    assert "/" in run(f"show-unused {warehouse} --table payments.flagged")
    run(
        f"follow-payments --view figures {topic} {warehouse} --table figures --checkpoint @second --drain"
    )
    assert " 800|" in run(f"read-view --view figures {warehouse} --table figures")


def test_model_commands_with_shared_replies_table(
    run, spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "HttpEndpoint", lambda url: EchoEndpoint())
    options = "--endpoint https://models.example --model m --replies @replies"
    assert "Re: " in run(
        f"chat --messages {small_dir}/support_messages.parquet {options}"
    )
    assert "Billing Issue" in run(
        f"enrich --task topic --rows {small_dir}/support_messages.parquet {options}"
    )
    assert "NEGATIVE" in run(
        f"score-sentiment --messages {small_dir}/support_messages.parquet"
    )
    options += f" --questions {small_dir}/questions.parquet"
    assert "source_key" in run(
        f"ask-invoices --documents {small_dir}/stored_objects.parquet {options}"
    )
    assert "context_text" in run(
        f"ask-documents --documents {small_dir}/stored_objects.parquet {options}"
    )
    assert "refused" in run(f"ask-retail --data-dir {small_dir} {options}")


def test_runs_built_in_queries_by_name(run, small_dir):
    assert "gap_seconds" in run(
        f"query --name telemetry.reporting_gaps --data-dir {small_dir}"
    )
    assert "logs.entries" in run("list-queries")
    with pytest.raises(SystemExit, match="no query nothing"):
        run(f"query --name nothing --data-dir {small_dir}")


def test_uri_scheme_selects_topic_and_table_backend(spark):
    assert open_topic(spark, "kafka://broker.example:9092", "t") == KafkaTopic(
        spark, "broker.example:9092", "t"
    )
    assert open_table(spark, "iceberg://lake", "sales.t") == IcebergTable(
        spark, "lake.sales.t"
    )


def test_rejects_output_path_that_overlaps_input(spark, run, tmp_path):
    table_path = tmp_path / "100%" / "telemetry.parquet"
    spark.range(5).write.parquet(str(table_path))
    with pytest.raises(ValueError, match="overlaps"):
        run(
            "query --name telemetry.row_count --data-dir @100% --save @100%/telemetry.parquet"
        )
    run("query --name telemetry.row_count --data-dir @100% --save @100%/report")
    assert (
        spark.read.parquet(str(table_path)).count()
        == spark.read.parquet(str(table_path.parent / "report")).first()[0]
        == 5
    )
