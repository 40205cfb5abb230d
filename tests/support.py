"""Helpers for building small warehouses and comparing results."""

import csv
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelyard import catalog
from parcelyard.filesystem import FileSystem
from parcelyard.sources.warehouse import SCHEMAS, table_path


def get_sample_warehouse_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def load_report_sql() -> dict[str, str]:
    """Return the reference SQL for each report that defines it, keyed by report name."""
    statements = {}
    for area in catalog.areas():
        for name in area.__all__:
            if statement := getattr(
                import_module(f"{area.__name__}.sql"), name.upper(), None
            ):
                statements[name] = statement
    return statements


def write_warehouse(directory: Path, **tables: Iterable[dict]) -> str:
    """Write a test warehouse and return its path. Omitted columns are null and omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(Path(table_path(str(directory), name)), name, tables.get(name, []))
    return str(directory)


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_text(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def read_csv_rows(path: Path, separator: str = ";") -> list[dict[str, str]]:
    """Read a CSV file, or all CSV files under a directory, using Python's ``csv`` module."""
    rows = []
    for csv_path in (
        [path] if path.is_file() else sorted(filter(Path.is_file, path.rglob("*.csv")))
    ):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=separator)
    return rows


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable
) -> list:
    """Evaluate an expression for each row, preserving order. Single-column rows may be passed as scalars."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        dict(zip(arrow_schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    input_df = spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    )
    return input_df.select(expression).toArrow().column(0).to_pylist()


def assert_maps(
    spark: SparkSession, transform: Callable[[Column], Column], cases: dict
) -> None:
    """Assert that ``transform``, applied to a string column, maps each key of ``cases`` to its value."""
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(
                    spark, transform(F.col("text")), "text string", cases
                ),
            )
        )
        == cases
    )


@contextmanager
def stop_at_commit(monkeypatch, number: int) -> Iterator[None]:
    """Inject a failure just before the ``number``-th table commit and assert that the block raises it."""
    original_create_text = FileSystem.create_text
    call_counter = count(1)

    def create_text_or_fail(self, path: str, text: str) -> None:
        if next(call_counter) == number:
            raise OSError("simulated stop")
        original_create_text(self, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(FileSystem, "create_text", create_text_or_fail)
        yield


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes written. Requires a local-mode session."""
    executor_metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_counter = executor_metrics.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    action()
    return shuffle_counter.getCount() - bytes_before


def run_sql(warehouse: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(warehouse).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        floats = [f"{value + 0.0:.6f}" for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    _assert_same_rows(collect_sorted_rows(result_df), sort_rows(expected))


def assert_matches_sql(result_df: DataFrame, warehouse: str, statement: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(warehouse, statement)
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual)
    ) ^ set(_get_column_types(expected))
    _assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    if len(actual) != len(expected):
        got = Counter(map(repr, actual))
        wanted = Counter(map(repr, expected))
        raise AssertionError(
            f"unexpected: {list(got - wanted)[:3]}, missing: {list(wanted - got)[:3]}"
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
