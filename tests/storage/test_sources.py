"""Tests for spreadsheet, database and service sources. URLs, passwords and tokens are dummy values."""

import io
from datetime import datetime
from email.message import Message
from types import SimpleNamespace

import pytest
from parcelyard.scratch import materialize, get_scratch_root, temporary_scratch
from parcelyard.sinks.table import Table
from parcelyard.sources import service
from parcelyard.sources.sheets import CellRange, grid_to_table
from parcelyard.sources.warehouse import read_table
from tests.support import assert_rows_equal, collect_sorted_rows

TASKS = [
    (courier, f" Ünï {courier} ", datetime(2021, 11, 1, 2, 3, 4, 5))
    for courier in [None, -7, 1, 1, 40, 2**62]
]


def test_read_table_supports_catalog_database_as_warehouse(spark, warehouse):
    ledger_df = read_table(spark, warehouse, "payment_ledger")
    ledger_df.selectExpr(
        "1 AS extra", *reversed(ledger_df.columns)
    ).createOrReplaceGlobalTempView("payment_ledger")
    assert_rows_equal(
        read_table(spark, "catalog:global_temp", "payment_ledger"),
        collect_sorted_rows(ledger_df),
    )


def test_cell_range_selects_rows_and_columns_and_pads_short_rows(spark):
    cells = [
        ["title"],
        ["-", "Code", None, "Name", "Beyond"],
        ["1", "a", "x", "", "y"],
        ["2", "b"],
        ["3", "c"],
    ]
    grid_df = spark.createDataFrame(
        list(enumerate(cells, 1)), "row_no long, cells array<string>"
    )
    table_df = grid_to_table(grid_df, CellRange.parse("b2:D4"))
    assert table_df.columns == ["Code", "Name"]
    assert_rows_equal(table_df, [("a", ""), ("b", None)])
    assert CellRange.parse("A1:AB9").last_column == 28
    with pytest.raises(ValueError, match="not a cell range"):
        CellRange.parse("A:J")


def test_service_lookup_retries_and_reports_persistent_failures(spark):
    failed_keys = set()

    def fetch(key):
        if key == "down" or (key == "flaky" and key not in failed_keys):
            failed_keys.add(key)
            raise TimeoutError("no answer")
        return key.upper()

    keys_df = spark.createDataFrame([("fine",), ("flaky",), ("down",)], "key string")
    responses_df = service.service_lookup(fetch, connections=2, pause_seconds=0)(
        keys_df
    )
    assert_rows_equal(
        responses_df,
        [
            ("fine", "FINE", None),
            ("flaky", "FLAKY", None),
            ("down", None, "TimeoutError: no answer"),
        ],
    )


def test_http_fetcher_url_encodes_key_and_sends_headers(monkeypatch):
    def fake_urlopen(request, timeout):
        response = io.BytesIO(
            f"{request.full_url} {request.get_header('Authorization')} é".encode()
        )
        response.headers = Message()
        return response

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    fetch = service.http_fetcher(
        "https://tracking.invalid/find?v=3", headers={"Authorization": "token"}
    )
    assert fetch("88 01&") == "https://tracking.invalid/find?v=3&q=88+01%26 token é"


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def create_fake_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(
            create_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(create_fake_cluster_session({}))


def test_temporary_scratch_cleans_up_only_data_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3), "kept")
    with temporary_scratch(spark):
        inner_df = materialize(spark.range(3), "removed")
        assert inner_df.count() == 3
    assert outer_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        inner_df.count()
