"""Tests for CSV files, archives and object stores. All test data, including the corrupt files, is synthetic."""

import hashlib
import os
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import fs

from millrace.jobs.flows import convert
from millrace.jobs.flows.layout import FIELD_NAMES
from millrace.jobs.flows.quality import load_validated
from millrace.jobs.markets.closes import inspect_csv, transfer_closes
from millrace.jobs.objects import buckets
from millrace.jobs.telemetry.readings import load_typed
from millrace.sources import archives, delimited, folders
from millrace.sources.stores import Entry, Store
from millrace.sources.transfer import transfer
from millrace.streaming.batches import AVAILABLE_NOW
from tests.helpers import (
    row_multiset,
    make_df,
    get_physical_plan,
    read_files,
    records,
    write_files,
)
from tests.samples import FLOW_HEADER, flow_file, flow_line, lz4

EDGE_CASE_FILES = {
    "a/empty": b"",
    "a/_DONE": b"x",
    "a/.hidden/note.gz": b"not really gzip",
    "a/day=3/copy [1] 100%25+#.txt": "\ufeffline\r\n".encode(),
    "b/メモ/at 10:30.txt": "🙂".encode(),
    "b/_DONE": b"\xff\xfe",
    **{f"deep/{n}/{'x/' * n}file": b"12345" for n in range(12)},
}


def test_flow_fields_map_to_columns_by_position(spark, tmp_path):
    lines = [
        " \t",
        "",
        FLOW_HEADER,
        flow_line(
            id_uint16="1",
            id_string="007",
            data_string3='"a ""b"", c\\"',
            timestamp_uint64=str(2**64 - 1),
        ),
        flow_line(
            id_uint16="+2", id_string=" x ", data_string3='""', timestamp_uint64="1.5"
        )
        + ",extra" * 30_000,
        "  ",
        "#1,3",
        FLOW_HEADER,
    ]
    source = write_files(
        tmp_path / "in",
        {"a.csv": "\r\n".join(lines), "sub/only_header.csv": FLOW_HEADER},
    )
    for _ in range(2):
        converted_df = convert.csv_to_parquet(spark, source, str(tmp_path / "out"))
    assert row_multiset(
        converted_df.select(
            "id_uint16", "id_string", "data_string3", "timestamp_uint64"
        )
    ) == row_multiset(
        [
            (1, "007", 'a "b", c\\', Decimal(2**64 - 1)),
            (2, " x ", None, None),
            (3, None, None, None),
            (None, "h2", "h19", None),
        ]
    )
    footers = [pq.read_metadata(path) for path in (tmp_path / "out").glob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def test_control_character_lines_are_kept_as_records(spark, tmp_path):
    lines = ["\x00\x00", "\x0c", " \x1a\t", "x"]
    source = write_files(
        tmp_path / "in", {"a.csv": "\n".join([FLOW_HEADER, " \t", *lines])}
    )
    assert "Exchange" not in get_physical_plan(
        delimited.read_raw_csv(spark, source, FIELD_NAMES)
    )
    convert.csv_to_parquet(spark, source, str(tmp_path / "batch"))
    stream_output = str(tmp_path / "streamed")
    checkpoint = str(tmp_path / "checkpoint")
    convert.start_ingest(
        spark, source, stream_output, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    for output in (str(tmp_path / "batch"), stream_output):
        assert row_multiset(convert.read_converted(spark, output)) == row_multiset(
            [(line, *[None] * 26) for line in lines]
        )


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": flow_file(1)})
    for target in (source, str(tmp_path), f"{source}/out", f"file://{source}/"):
        with pytest.raises(ValueError, match="overlaps"):
            convert.csv_to_parquet(spark, source, target)
    assert list(read_files(tmp_path / "in")) == ["a.csv"]


def test_writes_one_output_per_input_file(spark, tmp_path):
    row_counts = {
        "p1/a.csv": 2,
        "p2/a.csv": 3,
        "über 100%+/day=1/[b].csv": 1,
        "p2/none=%.csv": 0,
        "007": 1,
    }
    row_counts |= {
        "/".join(["a rather long folder name"] * 12) + "/a.csv": 2,
        "通信記録/東京都千代田区の中継局/二〇二五年三月の流量.csv": 1,
    }
    source = write_files(
        tmp_path / "in put",
        {name: flow_file(count) for name, count in row_counts.items()}
        | {"_SUCCESS": ""},
    )
    for _ in range(2):
        report_df = convert.convert_each_file(spark, source, str(tmp_path / "out"))
    assert row_multiset(report_df) == row_multiset(
        [
            (name, count, count, 1 if count else None)
            for name, count in row_counts.items()
        ]
    )
    for name, count in row_counts.items():
        output = pq.read_table(
            tmp_path / "out" / convert.get_output_name(name), partitioning=None
        )
        assert (output.num_rows, tuple(output.column_names)) == (
            count,
            ("file_path", *FIELD_NAMES),
        )


def test_restarted_file_stream_ingests_only_new_files(spark, tmp_path):
    table = str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")
    for new_files, expected in (
        ({}, 0),
        ({"p1/a.csv": flow_file(2)}, 2),
        ({"p2/a.csv": flow_file(3)}, 5),
        ({}, 5),
    ):
        source = write_files(tmp_path / "in", new_files)
        convert.start_ingest(
            spark, source, table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        assert convert.read_converted(spark, table).count() == expected


def test_file_stream_ingests_late_file_with_old_mtime(spark, tmp_path):
    table = str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")
    for name, age_in_days in (("new.csv", 0), ("old.csv", 400)):
        source = write_files(tmp_path / "in", {name: flow_file(1)})
        os.utime(tmp_path / "in" / name, (time.time() - 86_400 * age_in_days,) * 2)
        convert.start_ingest(
            spark, source, table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert convert.read_converted(spark, table).count() == 2


def test_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": flow_file(1)})
    documents_dir = write_files(
        tmp_path / "documents", {"_SUCCESS": "", "thesis.txt": "precious"}
    )
    for target in (documents_dir, f"{documents_dir}/thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            convert.csv_to_parquet(spark, source, target)
    assert read_files(tmp_path / "documents")["thesis.txt"] == b"precious"


def test_accepted_and_quarantined_counts_reconcile_after_rerun(
    spark, awkward_dir, tmp_path
):
    telemetry_df, lines_df = (
        folders.read_table(spark, awkward_dir, name)
        for name in ("telemetry", "flow_lines")
    )
    for _ in range(2):
        readings = load_typed(telemetry_df, str(tmp_path / "readings"))
        flows = load_validated(lines_df, str(tmp_path / "flows"))
    assert (
        (
            row_multiset(telemetry_df)
            - row_multiset(readings.quarantined.drop("failing_column"))
        ).total()
        == readings.accepted.count()
        == 8
    )
    assert row_multiset(readings.quarantined.select("failing_column")) == {
        ("machineid",): 4,
        ("datetime",): 1,
        ("volt",): 1,
    }
    assert (flows.accepted.count(), flows.quarantined.count()) == (4, 8)


def test_extraction_continues_after_corrupt_archives(spark, tmp_path):
    valid_archives = {
        "old.lz4/a b.lz4": lz4("one\n") + lz4(b"\xfftwo"),
        "_hidden.lz4": lz4(""),
    }
    corrupt_archives = {
        "cut.lz4": lz4("x" * 99) + lz4("y")[:-1],
        "tail.lz4": lz4("x") + b"!",
        "plain.lz4": b"a,b",
        "empty.lz4": b"",
    }
    inputs = (
        valid_archives
        | corrupt_archives
        | {"other.LZ4": lz4("x"), "other.lz4.tmp": lz4("x")}
    )
    folder = write_files(tmp_path, inputs)
    outputs = {"old.lz4/a b.csv": b"one\n\xfftwo", "_hidden.csv": b""}
    for _ in range(2):
        report_df = archives.extract_archives(spark, folder, folder)
        assert read_files(tmp_path) == inputs | outputs
    assert row_multiset(report_df.drop("archive_path", "error")) == row_multiset(
        [
            (name, "ok", len(content), hashlib.sha256(content).hexdigest())
            for name, content in outputs.items()
        ]
        + [
            (name.replace(".lz4", ".csv"), "failed", None, None)
            for name in corrupt_archives
        ]
    )


def test_corrupt_archive_is_not_partially_loaded(spark, tmp_path):
    long_field = "é" * archives.BLOCK_BYTES
    count = 50
    line = flow_line(data_string1=long_field)
    large_csv = "\r\n".join(["", " ", FLOW_HEADER, *[line] * count]).encode()
    folder = write_files(
        tmp_path / "in",
        {
            "straddling.lz4": lz4(large_csv[:1001]) + lz4(large_csv[1001:]),
            "lone_return.lz4": lz4(
                f"{FLOW_HEADER}\n" + flow_line(data_string1="a\rb") + "\n\n"
            ),
            "header.lz4": lz4(FLOW_HEADER),
            "cut.lz4": lz4(large_csv)[:-5],
            "not_text.lz4": lz4(large_csv + b"\xc3"),
        },
    )
    loaded_df = convert.archives_to_parquet(
        spark, folder, str(tmp_path / "out"), str(tmp_path / "broken")
    )
    assert row_multiset(
        loaded_df.groupBy("archive_path", "data_string1", "flag_uint16").count()
    ) == row_multiset(
        [("straddling.lz4", long_field, 1, count), ("lone_return.lz4", "a\rb", 1, 1)]
    )
    assert sorted(pq.read_table(tmp_path / "broken")["archive_path"].to_pylist()) == [
        "cut.lz4",
        "not_text.lz4",
    ]


def test_inventory_lists_all_objects(spark, tmp_path):
    root = write_files(tmp_path / "my store", EDGE_CASE_FILES)
    (tmp_path / "my store/a/no files").mkdir()
    (tmp_path / "my store/a/loop").symlink_to(root)
    inventory = records(buckets.build_inventory(spark, root))
    assert sorted(
        (f"{bucket}/{key}", size) for bucket, key, size, *_ in inventory
    ) == sorted((name, len(body)) for name, body in EDGE_CASE_FILES.items())
    assert {(bucket, *totals) for bucket, _, _, *totals in inventory} == {
        ("a", 4, 25),
        ("b", 2, 6),
        ("deep", 12, 60),
    }
    with pytest.raises(FileNotFoundError):
        buckets.build_inventory(spark, f"{root}/missing")


def test_objects_are_read_unchanged(spark, tmp_path):
    texts = records(buckets.read_texts(spark, write_files(tmp_path, EDGE_CASE_FILES)))
    utf8_files = {
        name: body.decode()
        for name, body in EDGE_CASE_FILES.items()
        if name != "b/_DONE"
    }
    assert {f"{bucket}/{key}": tuple(rest) for bucket, key, *rest in texts} == {
        name: ("ok", content, len(content)) for name, content in utf8_files.items()
    } | {"b/_DONE": ("not_utf8", None, None)}


def test_upload_reports_unreadable_files_and_overwrites(spark, tmp_path):
    source = write_files(tmp_path / "source", EDGE_CASE_FILES)
    (tmp_path / "source/a/lost").symlink_to(tmp_path / "nowhere")
    buckets.upload_tree(spark, source, str(tmp_path / "store"), "up/2025")
    write_files(tmp_path / "store", {"up/2025/a/_DONE": "left by a run that stopped"})
    report_df = buckets.upload_tree(spark, source, str(tmp_path / "store"), "up/2025/")
    assert read_files(tmp_path / "store") == {
        f"up/2025/{name}": body for name, body in EDGE_CASE_FILES.items()
    }
    assert records(report_df.filter("status != 'copied'").drop("error")) == [
        ("a/lost", "up/2025/a/lost", "failed", None, None)
    ]


def test_remote_store_listing_matches_mounted_store(tmp_path):
    mounted, remote = (
        Store(f"file:{write_files(tmp_path, EDGE_CASE_FILES)}") for _ in range(2)
    )
    remote.files, remote.root = (
        fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem()),
        tmp_path.name,
    )
    for folder in ("", "a", "b/メモ"):
        listings = (
            {entry[:3] for entry in store.children(Entry(folder, True), 10)}
            for store in (remote, mounted)
        )
        assert next(listings) == next(listings)


def test_store_rejects_path_traversal(tmp_path):
    for key in ("../outside", "/outside"):
        with pytest.raises(PermissionError):
            Store(f"file:{tmp_path}").write(key, [b""])


def test_schema_inference_scans_all_rows_of_all_files(spark, tmp_path, capsys):
    files = {
        "0 blank.csv": "\n",
        "[a].csv": "\nsmall,large,fraction,word,unused\n1,1,1,1,\n\n-2,2147483648,2\n",
        "b.csv": "other,names\n,3,9223372036854775808,NaN,,extra\n",
    }
    assert records(inspect_csv(spark, write_files(tmp_path, files))) == [
        (1, "small", "int", 3, 2, -2.0, 1.0),
        (2, "large", "bigint", 3, 3, 1.0, 2.0**31),
        (3, "fraction", "double", 3, 3, 1.0, 2.0**63),
        (4, "word", "string", 3, 2, None, None),
        (5, "unused", "string", 3, 0, None, None),
    ]
    assert "2147483648" in capsys.readouterr().out


def test_duplicate_header_names_are_reported_verbatim(spark, tmp_path):
    profile_df = inspect_csv(
        spark, write_files(tmp_path, {"a.csv": ' \na,A,,"b,c",a\n1,x,2.5,3,\n'})
    )
    expected = [
        ("a", "int"),
        ("A", "string"),
        ("_c2", "double"),
        ("b,c", "int"),
        ("a", "string"),
    ]
    assert (
        records(profile_df.orderBy("column_no").select("column_name", "inferred_type"))
        == expected
    )


def test_transfer_preserves_all_rows_and_source_files(spark, tmp_path):
    files = {"a.csv": b"h\n1,2.5,n/a\n,,,,,,,\n\n1,2,3,4,5,6,7,8,9\n"}
    output_df = transfer_closes(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "parquet")
    )
    expected = row_multiset(
        [(1.0, 2.5, *[None] * 6), (None,) * 8, tuple(map(float, range(1, 9)))]
    )
    assert row_multiset(output_df) == expected
    assert read_files(tmp_path / "in") == files
    for source, target in (("parquet", "orc"), ("orc", "csv"), ("csv", "json")):
        assert (
            row_multiset(
                transfer(
                    spark,
                    str(tmp_path / source),
                    source,
                    str(tmp_path / target),
                    target,
                )
            )
            == expected
        )


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.text('",\\\r\n #\x00\ufeff'),
        min_size=30,
        max_size=60,
    )
)
@example(
    [
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        '"',
        '""',
        '\\"',
        "\\",
        "",
        None,
        "text",
        "#",
        "null",
        '"\x00',
    ]
)
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("export"))
    df = make_df(spark, [(value,) for value in texts], "text string")
    delimited.export_csv(df, folder)
    delimited.export_csv(df, folder)
    assert row_multiset(
        delimited.read_export(spark, folder, df.schema)
    ) == row_multiset([(value or None,) for value in texts] * 2)


def test_external_table_reads_new_files_and_keeps_data_on_drop(spark, tmp_path):
    folder = str(tmp_path)
    with folders.temporary_table(spark, "landing", folder, "a int") as table_name:
        folders.land(make_df(spark, [(1,)], "a int"), folder)
        assert records(folders.read_catalog_table(spark, table_name)) == [(1,)]
        folders.land(make_df(spark, [(2, "new")], "a int, b string"), folder)
        assert row_multiset(
            folders.read_catalog_table(spark, table_name)
        ) == row_multiset([(1,), (2,)])
    assert not spark.catalog.tableExists(table_name)
    assert row_multiset(folders.read_folder(spark, folder)) == row_multiset(
        [(1, None), (2, "new")]
    )
