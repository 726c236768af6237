"""Tests for versioned tables, upserts and migration scripts."""

import random
import re
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from millrace.jobs.invoices.register import load_register
from millrace.jobs.lifecycle.queries import replacement_history, snapshot_list
from millrace.jobs.payments import high_value
from millrace.jobs.payments.messages import UNBOUNDED_SCHEMA
from millrace.jobs.retail.aggregates import CustomerTotals
from millrace.plans import migration
from millrace.sources.folders import read_table
from millrace.tables.base import Batch, UnknownSnapshotError
from millrace.tables.commits import PartitionSpec
from millrace.tables.iceberg import IcebergTable, catalog_settings
from millrace.tables.loading import ValidatedTable
from millrace.tables.lookback import changes_between, read_versions
from millrace.tables.maintenance import compact, run_maintenance
from millrace.tables.merging import MergedTable
from millrace.tables.versioned import VersionedTable
from millrace.tables.warehouse import Warehouse
from tests.helpers import row_multiset, make_df, read_files, records
from tests.samples import timestamp_at


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "my table"))


def test_schema_evolution_is_metadata_only_and_reused_column_name_starts_null(
    spark, table, tmp_path
):
    table.replace(make_df(spark, [(1, "old")], "id bigint, name string"))
    first_snapshot_id = table.snapshot_id()
    files_before = read_files(tmp_path / "my table/data")
    table.rename_column("name", "payer")
    table.add_column("name", "varchar(3)")
    assert read_files(tmp_path / "my table/data") == files_before
    table.append(make_df(spark, [("new", 2)], "NAME string, id int"))
    reopened = VersionedTable(spark, table.folder)
    assert reopened.read().dtypes == [
        ("id", "bigint"),
        ("payer", "string"),
        ("name", "string"),
    ]
    assert row_multiset(reopened.read()) == row_multiset(
        [(1, "old", None), (2, None, "new")]
    )
    assert reopened.read(first_snapshot_id).columns == ["id", "name"]
    assert read_versions(reopened, [first_snapshot_id, first_snapshot_id]).count() == 2


def test_invalid_operations_raise_and_leave_table_unchanged(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_missing("id int, name varchar(2)")
    table.append(make_df(spark, [(1, "🙂🙂")], "id int, name string"))
    head = table.head()
    error_cases = [
        ("already has", lambda: table.add_column("ID", "int")),
        ("already has", lambda: table.rename_column("id", "name")),
        ("no column", lambda: table.rename_column("nothing", "x")),
        ("no column", lambda: table.update({"nothing": "1"}, "true")),
        ("no column", lambda: table.append(make_df(spark, [(1,)], "nothing int"))),
        ("(?i)type", lambda: table.append(make_df(spark, [("1",)], "id string"))),
        ("(?i)overflow", lambda: table.append(make_df(spark, [(2**31,)], "id bigint"))),
        (
            "longer than 2",
            lambda: table.append(make_df(spark, [("ab ",)], "name string")),
        ),
        ("longer than 2", lambda: table.update({"name": "'abc'"}, "true")),
    ]
    for error_pattern, operation in error_cases:
        with pytest.raises(Exception, match=error_pattern):
            operation()
    for snapshot_id in (0, 1, 99):
        with pytest.raises(UnknownSnapshotError):
            table.read(snapshot_id)
    table.create_if_missing("other string")
    assert table.head() == head


def test_update_uses_original_values_and_rewrites_only_matching_segments(spark, table):
    table.create_if_missing("a int, b int, time timestamp_ntz", PartitionSpec("time"))
    table.append(
        make_df(
            spark,
            [(1, 2, timestamp_at()), (None, 5, timestamp_at()), (0, 0, None)],
            "a int, b int, time timestamp_ntz",
        )
    )
    head_before = table.head()
    table.update({"a": "b", "b": "a"}, "a > 0")
    assert row_multiset(table.read().drop("time")) == row_multiset(
        [(2, 1), (None, 5), (0, 0)]
    )
    assert [
        segment.partition
        for segment in set(head_before.segments) & set(table.head().segments)
    ] == ["none"]
    changes_df = changes_between(table, head_before.number, table.snapshot_id()).drop(
        "time"
    )
    assert row_multiset(changes_df) == row_multiset(
        [(1, 2, "removed", 1), (2, 1, "added", 1)]
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, table):
    table.create_if_missing("id bigint")
    stale_head = table.head()
    VersionedTable(spark, table.folder).append(spark.range(2))
    with pytest.raises(FileExistsError):
        table.rewrite(stale_head, [], spark.range(5), "append")
    assert table.read().count() == 2


def test_failed_audit_prevents_commit(spark, table):
    def fail_audit(staged_df):
        raise ValueError(f"{staged_df.count()} rows")

    table.replace(spark.range(2))
    with pytest.raises(ValueError, match="5 rows"):
        table.replace(spark.range(5), audit=fail_audit)
    assert table.read().count() == 2


def test_all_snapshots_stay_readable_after_random_operations(spark, table):
    rng = random.Random(3)
    table.create_if_missing("a int")
    columns, rows, expected = ["a"], [], {}
    for operation in [
        "append",
        *rng.sample(
            ["append", "add", "rename", "update", "replace", "compact"] * 3, 18
        ),
    ]:
        new_column = rng.choice(sorted(set("abcde") - set(columns)))
        if operation == "add":
            table.add_column(new_column, "int")
            columns, rows = [*columns, new_column], [(*row, None) for row in rows]
        elif operation == "rename":
            table.rename_column(columns[-1], new_column)
            columns = [*columns[:-1], new_column]
        elif operation == "append":
            new_rows = [
                tuple(rng.choice([None, 1, 2]) for _ in columns) for _ in range(4)
            ]
            table.append(
                make_df(
                    spark, new_rows, ", ".join(f"{column} int" for column in columns)
                )
            )
            rows = rows + new_rows
        elif operation == "update":
            table.update({columns[-1]: "2"}, f"{columns[0]} = 1")
            rows = [(*row[:-1], 2) if row[0] == 1 else row for row in rows]
        elif operation == "replace":
            table.replace(table.read().select(*reversed(columns)))
            columns, rows = columns[::-1], [row[::-1] for row in rows]
        else:
            compact(table)
        expected.setdefault(table.snapshot_id(), (columns, row_multiset(rows)))
    assert {
        snapshot_id: (
            table.read(snapshot_id).columns,
            row_multiset(table.read(snapshot_id)),
        )
        for snapshot_id in expected
    } == expected
    total_records = dict(
        records(table.snapshots().select("snapshot_id", "total_records"))
    )
    assert total_records == {
        snapshot_id: row_counts.total()
        for snapshot_id, (_, row_counts) in expected.items()
    }


def test_snapshot_lineage_is_consistent_and_chronological(spark, data_dir):
    history_dfs = (
        snapshot_list(spark, data_dir).select(
            "commit_no", "snapshot_id", "parent_commit_no", "parent_id", "committed_at"
        ),
        replacement_history(spark, data_dir).select(
            "commit_no", "snapshot", "parent_commit_no", "parent", "made_current_at"
        ),
    )
    for history_df in history_dfs:
        commit_numbers, snapshot_ids, parent_numbers, parent_ids, commit_times = zip(
            *sorted(records(history_df))
        )
        assert len(set(snapshot_ids)) == len(snapshot_ids)
        assert parent_ids == tuple(
            map(dict(zip(commit_numbers, snapshot_ids)).get, parent_numbers)
        )
        assert list(commit_times) == sorted(commit_times)


def test_rows_exceeding_varchar_limit_are_quarantined_with_all_columns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    target = ValidatedTable(
        warehouse.table("a.kept"), warehouse.table("a.aside"), "name varchar(2)"
    )
    df = make_df(spark, [("🙂é", 1), (None, 2), ("ab ", 3)], "name string, place int")
    target.create_if_missing(df.schema)
    for _ in range(2):
        target.append(df, Batch("loader", 0))
    assert row_multiset(target.table.read()) == row_multiset([("🙂é",), (None,)])
    assert records(target.quarantine.read()) == [("ab ", 3)]
    with pytest.raises(ValueError):
        warehouse.table("../elsewhere")


def test_invalid_invoices_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    register, quarantine = map(
        Warehouse(spark, str(tmp_path)).table, ["register", "quarantine"]
    )
    load_register(
        read_table(spark, awkward_dir, "stored_objects"), register, quarantine
    )
    register_df = register.read().select(
        "invoice_number", "source_key", "document_count", "totals_agree"
    )
    assert sorted(records(register_df)) == [
        ("4", "sum b", 2, True),
        ("5", "bare", 1, False),
    ]
    assert row_multiset(quarantine.read().select("reason")) == {
        ("unreadable",): 1,
        ("not_utf8",): 1,
        ("no_invoice_number",): 4,
    }


def test_upsert_is_idempotent_and_stores_one_row_per_key(spark, table):
    merged = MergedTable(
        table,
        lambda df: df.groupBy("id").agg(F.max("n").alias("n")),
        PartitionSpec("id", buckets=32),
    )
    merged.upsert(spark.range(120_000).withColumn("n", F.lit(1)))
    segments_before = set(table.head().segments)
    for _ in range(2):
        merged.upsert(make_df(spark, [(key, 2) for key in range(10)], "id int, n int"))
        assert dict(
            records(VersionedTable(spark, table.folder).read().groupBy("n").count())
        ) == {1: 119_990, 2: 10}
    assert records(table.snapshots().select("total_records")) == [(120_000,)] * 3
    assert len(segments_before & set(table.head().segments)) >= 22


def test_upsert_merges_into_large_date_partition(spark, table):
    merged = MergedTable(
        table,
        lambda df: df.groupBy("id", "time").agg(F.max("n").alias("n")),
        PartitionSpec("time"),
    )
    for count, value in ((120_000, 1), (10, 2), (10, 2)):
        merged.upsert(
            spark.range(count).selectExpr(
                "id", "TIMESTAMP_NTZ '2025-03-01 08:00' AS time", f"{value} AS n"
            )
        )
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (120_000, 120_010)


@pytest.mark.parametrize("layout", [None, PartitionSpec("id", buckets=2)])
def test_maintenance_deletes_only_files_exclusive_to_expired_snapshots(
    spark, table, layout
):
    table.create_if_missing("id bigint", layout)
    for _ in range(3):
        table.append(spark.range(100, numPartitions=4))
    first_id, second_id, third_id = sorted(
        snapshot_id
        for (snapshot_id,) in records(table.snapshots().select("snapshot_id"))
    )
    before, after = run_maintenance(table, keep_snapshots=2).storage.collect()
    assert after.current_files <= 2 < before.current_files
    assert after.stored_files == before.stored_files + after.current_files
    assert (
        row_multiset(table.read())
        == row_multiset(table.read(third_id))
        == row_multiset([(i,) for i in range(100)] * 3)
    )
    for expired_id in (first_id, second_id):
        with pytest.raises(UnknownSnapshotError, match="expired"):
            VersionedTable(spark, table.folder).read(expired_id)

    table.expire_snapshots(1)
    assert len(list(Path(table.folder).rglob("*.parquet"))) == after.current_files
    assert table.read().count() == 300 and table.snapshots().count() == 1


def test_unreferenced_directories_from_previous_run_are_reported_not_deleted(
    spark, table
):
    table.replace(spark.range(10, numPartitions=3))
    (old_segment,) = table.head().segments
    unreferenced_df = run_maintenance(
        VersionedTable(spark, table.folder), keep_snapshots=1
    ).unused
    assert records(unreferenced_df.select("path", "files")) == [
        (f"{table.folder}/{old_segment.folder}", 3)
    ]


def test_compaction_uses_target_file_size_and_skips_large_files(spark, table):
    table.replace(spark.range(40_000, numPartitions=8))
    total_bytes = table.files().agg(F.sum("bytes")).first()[0]
    compact(table, total_bytes // 2 + 1)
    compacted_segments = table.head().segments
    assert table.files(compacted_segments).count() == 2
    compact(table, total_bytes // 2)
    assert table.head().segments == compacted_segments


def test_upsert_rewrites_only_affected_date_partitions(spark, table):
    merged = MergedTable(
        table,
        lambda df: df.groupBy("time").agg(F.max("n").alias("n")),
        PartitionSpec("time"),
    )
    merged.upsert(
        make_df(
            spark,
            [(timestamp_at(), 1), (timestamp_at(days=1), 1)],
            "time timestamp_ntz, n int",
        )
    )
    segments_before = set(table.head().segments)
    merged.upsert(
        make_df(
            spark,
            [(timestamp_at(days=1), 2), (timestamp_at(days=2), 3)],
            "time timestamp_ntz, n int",
        )
    )
    assert [
        segment.partition for segment in segments_before & set(table.head().segments)
    ] == ["2025-03-09"]
    assert row_multiset(table.read()) == row_multiset(
        [(timestamp_at(), 1), (timestamp_at(days=1), 2), (timestamp_at(days=2), 3)]
    )


def test_customer_totals_refresh_is_idempotent(spark, table):
    schema = "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz"
    totals = CustomerTotals(table)
    totals.refresh(
        make_df(
            spark,
            [
                (1, 5.0, timestamp_at()),
                (2, float("nan"), timestamp_at()),
                (None, 1.0, timestamp_at()),
            ],
            schema,
        ),
        0,
    )
    for _ in range(2):
        totals.refresh(
            make_df(spark, [(1, 2.0, None), (3, float("-inf"), None)], schema), 1
        )
    expected = [
        (1, 2, 7.0, timestamp_at(), "updated"),
        (2, 1, 0.0, timestamp_at(), "kept"),
        (3, 1, 0.0, None, "inserted"),
    ]
    assert row_multiset(totals.read()) == row_multiset(expected)


def test_migration_flags_amounts_strictly_above_threshold_and_audits_each_run(
    spark, table, tmp_path
):
    expected_flags = {
        873_737: "Y",
        56_174: None,
        400_001: "Y",
        400_000: None,
        -1: None,
        None: None,
    }
    payments_df = make_df(
        spark,
        [(1, "x", "two\nlines", amount) for amount in expected_flags],
        UNBOUNDED_SCHEMA,
    )
    for _ in range(2):
        audit_df = high_value.migrate_with_audit(
            payments_df, table, str(tmp_path / "audit")
        )
        assert row_multiset(table.read().select("amount", "highval")) == row_multiset(
            list(expected_flags.items())
        )
    assert [row[-1] for row in records(audit_df)] == [
        None,
        6,
        None,
        6,
        None,
        6,
        None,
        6,
        2,
    ]
    first_log, _ = sorted((tmp_path / "audit").glob("*.log"))
    assert re.fullmatch(r"migration_[0-9]{8}_[0-9]{6}", first_log.stem)
    assert sorted(path.name for path in first_log.with_suffix("").iterdir()) == [
        f"step_0{n}" for n in (2, 4, 6, 8, 9)
    ]


def test_failed_migration_step_is_logged(spark, table, tmp_path):
    steps = [
        migration.Step(migration.replace_with(spark.range(1)), "copy"),
        migration.Step(migration.add_column("id", "int"), "add"),
    ]
    with pytest.raises(ValueError):
        migration.run_with_audit(table, steps, str(tmp_path / "audit"), ("flag", "Y"))
    (log_path,) = (tmp_path / "audit").glob("*.log")
    assert "failed: The table already has a column id." in log_path.read_text()


def test_iceberg_table_issues_expected_sql():
    mock_spark, mock_df = MagicMock(), MagicMock()
    mock_spark.catalog.tableExists.return_value = False
    table = IcebergTable(mock_spark, "lake.sales.t")
    table.create_if_missing("id bigint")
    table.add_column("selcol", "varchar(10)")
    table.rename_column("selcol", "highval")
    table.update({"highval": "'Y'"}, "amount > 400000")
    table.append(mock_df, Batch("stream", 7))
    assert [call.args[0] for call in mock_spark.sql.call_args_list] == [
        "CREATE TABLE IF NOT EXISTS lake.sales.t (id bigint)",
        "ALTER TABLE lake.sales.t ADD COLUMN `selcol` varchar(10)",
        "ALTER TABLE lake.sales.t RENAME COLUMN `selcol` TO `highval`",
        "UPDATE lake.sales.t SET `highval` = 'Y' WHERE amount > 400000",
    ]
    mock_df.writeTo.return_value.option.assert_called_once_with(
        "snapshot-property.batch.stream", 7
    )
    assert (
        catalog_settings("lake", "s3a://bucket/tables")[
            "spark.sql.catalog.lake.warehouse"
        ]
        == "s3a://bucket/tables"
    )


def test_ddl_runs_against_jdbc_catalog(spark):
    """Spark's JDBC catalog accepts the same DDL as Iceberg's, but does not support updates or snapshots."""
    spark.conf.set(
        "spark.sql.catalog.side",
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
    )
    spark.conf.set("spark.sql.catalog.side.url", "jdbc:derby:memory:side;create=true")
    table = IcebergTable(spark, "side.APP.payments")
    for row_id in (1, 2):
        table.create_if_missing("id bigint")
        table.append(make_df(spark, [(row_id,)], "id int"))
    table.add_column("selcol", "varchar(10)")
    assert row_multiset(table.read()) == row_multiset([(1, None), (2, None)])


def test_table_supports_other_hadoop_filesystems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./shared", tmp_path.as_uri()
    )
    table = VersionedTable(spark, "viewfs://lake/shared/numbers")
    table.replace(spark.range(3))
    table.update({"id": "9"}, "id = 0")
    assert row_multiset(VersionedTable(spark, table.folder).read()) == row_multiset(
        [(9,), (1,), (2,)]
    )
    assert table.snapshots().count() == 2
