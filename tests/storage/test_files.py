"""Tests for reading and writing CSV files. Malformed records and invalid bytes are synthetic."""

import csv
import io
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from parcelyard.functions.delimited import COMMA, COMMA_REPORT, SEMICOLON, CsvDialect
from parcelyard.operators import records
from parcelyard.operators.timeline import HOT_KEY_ROWS_SETTING
from parcelyard.sinks.csv import write_csv, write_csv_file, write_csv_with_header
from parcelyard.sinks.files import _commit_files, write_files
from parcelyard.sources import landing
from parcelyard.sources.landing import (
    RECORD_SCHEMA,
    list_dated_folders,
    list_files,
    read_csv,
    read_records,
)
from tests.support import assert_maps, assert_rows_equal, read_csv_rows, write_text

FIELD_STRATEGY = st.text(alphabet='ab ,;"\n\r\t\\é', max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)


@pytest.fixture(params=["whole", "blocks"])
def read(spark, configure, monkeypatch, request):
    """Return a function that reads a file whole or in tiny input splits, many of which start or end in a quoted field."""
    original_materialize = landing.materialize

    def materialize_and_restore_split_size(df, label):
        materialized_df = original_materialize(df, label)
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        return materialized_df

    def read_file(root, block_bytes):
        if request.param == "blocks":
            monkeypatch.setattr(
                landing, "materialize", materialize_and_restore_split_size
            )
            configure(
                {
                    "spark.sql.files.maxPartitionBytes": str(block_bytes),
                    HOT_KEY_ROWS_SETTING: "3",
                }
            )
        return read_records(spark, str(root), ["a.csv"], COMMA)

    return read_file


def test_split_keeps_empty_fields_and_strips_only_unquoted_leading_spaces(spark):
    cases = {
        "": [""],
        "a,,": ["a", "", ""],
        '  a ,\tb, " c,""d""",""': ["a ", "\tb", ' c,"d"', ""],
        '12" pipe,"x\ny"': ['12" pipe', "x\ny"],
        '"' + 'long ""text"", ' * 20_000 + '",z': ['long "text", ' * 20_000, "z"],
    }
    assert_maps(spark, COMMA_REPORT.split, cases)
    assert_maps(spark, CsvDialect("|").split, {' a|"b|c"': [" a", "b|c"]})


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=1, max_size=4), min_size=60, max_size=90
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_records_round_trip(read, tmp_path_factory, rows, line_end):
    def format_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    root = write_text(
        tmp_path_factory.mktemp("blocks"), {"a.csv": "".join(map(format_record, rows))}
    )
    records_df = read(root, block_bytes=97)
    start_line_numbers = accumulate(
        (format_record(fields).count("\n") for fields in rows), initial=1
    )
    assert_rows_equal(
        records_df.select("line_no", COMMA.split("line")), zip(start_line_numbers, rows)
    )


@pytest.mark.parametrize("block_bytes", ["9", "128m"])
def test_unbalanced_quotes_and_invalid_bytes_do_not_affect_other_records(
    read, tmp_path, block_bytes
):
    content = b'\xef\xbb\xbfh,i\n12" pipe,x\n"a\n\nb",y\nbad\xff,z\n\n"never closed,1\nnext,2\nlast,3'
    (tmp_path / "a.csv").write_bytes(content)
    records_df = read(tmp_path, block_bytes)
    expected = [
        "h,i",
        '12" pipe,x',
        '"a\n\nb",y',
        "bad\ufffd,z",
        "",
        '"never closed,1',
        "next,2",
        "last,3",
    ]
    assert [row.line for row in records_df.orderBy("line_no").collect()] == expected


def test_unbalanced_quote_does_not_pair_with_quotes_in_later_records(read, tmp_path):
    lines = [
        "h,i",
        '"stray,1',
        "a,b",
        '"x,y",2',
        '3,"stray',
        '"",4',
        '5,"p\nq"',
        '"stray',
        '5" box,6',
        '"\n","\n"',
    ]
    records_df = read(write_text(tmp_path, {"a.csv": "\n".join(lines)}), block_bytes=11)
    assert [row.line for row in records_df.orderBy("line_no").collect()] == lines


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(FIELD_STRATEGY, st.none() | FIELD_STRATEGY), min_size=30, max_size=60
    ),
    st.sampled_from([COMMA, SEMICOLON]),
)
def test_both_csv_writers_preserve_all_characters(
    spark, tmp_path_factory, rows, dialect
):
    output_dir = tmp_path_factory.mktemp("exports")
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, str(output_dir), "parts", dialect=dialect)
    write_csv_file(df, str(output_dir / "one.csv"), dialect=dialect)
    for export_path in (output_dir / "parts", output_dir / "one.csv"):
        written_rows = read_csv_rows(export_path, dialect.separator)
        assert sorted((row["a"], row["b"]) for row in written_rows) == sorted(
            (a, b or "") for a, b in rows
        )
        assert_rows_equal(
            read_csv(spark, str(export_path), df.schema, dialect),
            [(a or None, b or None) for a, b in rows],
        )


def test_single_file_export_overwrites_and_leaves_no_temp_files(spark, tmp_path):
    export_path = tmp_path / "ids.csv"
    for num_rows in (5, 0, 1000):
        write_csv_file(spark.range(0, num_rows, 1, 12), str(export_path))
        assert export_path.read_text().split() == ["id", *map(str, range(num_rows))]
        assert (
            read_csv(spark, str(export_path), "id long", SEMICOLON).count() == num_rows
        )
    assert [path.name for path in tmp_path.iterdir() if path.suffix != ".crc"] == [
        "ids.csv"
    ]


def test_export_overwrites_only_its_own_directory(spark, tmp_path):
    for name, rows in [
        ("other", [("sun", 0)]),
        ("days", [("mon", 1), ("tue", 2)]),
        ("days", [("tue", 3)]),
    ]:
        write_csv(
            spark.createDataFrame(rows, ["day", "n"]), str(tmp_path), name, by="day"
        )
    rows_by_partition = {
        str(path.relative_to(tmp_path)): read_csv_rows(path)
        for path in tmp_path.glob("*/day=*")
    }
    assert rows_by_partition == {
        "other/day=sun": [{"n": "0"}],
        "days/day=tue": [{"n": "3"}],
    }


def test_writes_case_sensitive_header_to_every_part_file(spark, tmp_path):
    df = spark.range(0, 4, 1, 2).selectExpr("id", "-id AS other")
    write_csv_with_header(df, str(tmp_path), "wide", ["fee", "Fee"])
    parts = sorted(path.read_text() for path in (tmp_path / "wide").glob("part-*"))
    assert parts == ["fee;Fee\n", "fee;Fee\n0;0\n1;-1\n", "fee;Fee\n2;-2\n3;-3\n"]


def test_write_files_preserves_line_order_across_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = {
        "2021-11-01/big.csv": [f"line {n}" for n in range(900)],
        "2021-11-02/a b+[1]%20=.csv": ['"x\ny"', "", "z"],
    }
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    root = str(tmp_path / "landing area")
    write_files(spark.createDataFrame(rows[::-1], RECORD_SCHEMA), root)
    assert list_dated_folders(spark, root) == ["2021-11-01", "2021-11-02"]
    assert_rows_equal(
        list_files(spark, root).select("file_path"), [(path,) for path in files]
    )
    records_df = read_records(spark, root, list(files), COMMA).orderBy(
        "file_path", "line_no"
    )
    assert [(row.file_path, row.line) for row in records_df.collect()] == [
        (path, line) for path, _, line in rows
    ]


def test_commit_files_is_idempotent(tmp_path):
    parts_dir = write_text(tmp_path / "_parts", {"1": "a\n", "2": "b\n", "3": "c\n"})
    batch = pa.record_batch(
        {
            "file_path": ["x/one", "two"],
            "parts": [[f"{parts_dir}/1"], [f"{parts_dir}/2", f"{parts_dir}/3"]],
        }
    )
    for _ in range(2):
        list(_commit_files(f"file://{parts_dir}", [batch]))
    assert [(tmp_path / name).read_text() for name in ("x/one", "two")] == [
        "a\n",
        "b\nc\n",
    ]


@pytest.mark.parametrize("path", ["../outside.csv", "/absolute.csv", "a/../../b.csv"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PythonException, match="not a path below"):
        write_files(
            spark.createDataFrame([(path, 1, "x")], RECORD_SCHEMA),
            str(tmp_path / "root"),
        )
    assert not list(tmp_path.rglob("*.csv"))


def test_records_are_parsed_with_their_file_header_in_every_block(spark, monkeypatch):
    monkeypatch.setattr(records, "BLOCK_LINES", 2)
    files = {
        "a": ["X,Y", "1,2", "3", "4,5,6", "7,8", "Total,4"],
        "b": ["Z,Y", "0,9", "Total,1"],
    }
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    lines_df = spark.createDataFrame(
        [*rows, ("headless", 2, "1,2"), ("headless", 3, "Total,1")], RECORD_SCHEMA
    )
    parsed_df = records.ReportFormat(COMMA, has_footer=True).parse(lines_df, ["y", "x"])
    values_df = records.get_accepted_records(parsed_df).select(
        F.get("values", 0), F.get("values", 1)
    )
    assert_rows_equal(values_df, [("2", "1"), (None, "3"), ("8", "7"), ("9", None)])
    assert_rows_equal(
        records.get_rejected_records(parsed_df),
        [("a", 4, "too_many_fields", "4,5,6"), ("headless", 2, "no_header", "1,2")],
    )


def test_single_line_records_are_unaffected_by_multiline_record_in_another_file(
    spark, tmp_path
):
    (tmp_path / "plain.csv").write_bytes(b'a;b\r\n"x;y";1\r\n\r\n5 inch";2')
    single_line_rows = [
        ("plain.csv", line_no, line)
        for line_no, line in enumerate(["a;b", '"x;y";1', "", '5 inch";2'], start=1)
    ]
    single_line_df = read_records(spark, str(tmp_path), None, SEMICOLON)
    assert_rows_equal(single_line_df, single_line_rows)
    assert not any("joined-lines" in file for file in single_line_df.inputFiles())

    (tmp_path / "broken.csv").write_bytes(b'a;b\n"x\ny";1\n')
    multiline_rows = [("broken.csv", 1, "a;b"), ("broken.csv", 2, '"x\ny";1')]
    assert_rows_equal(
        read_records(spark, str(tmp_path), None, SEMICOLON),
        single_line_rows + multiline_rows,
    )
