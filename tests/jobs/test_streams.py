"""Test that streaming results match batch results regardless of arrival order or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelyard import streaming
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import read_table, table_path
from parcelyard.streaming import runner
from parcelyard.streaming.alerts import get_alerts_as_of
from parcelyard.streaming.reports import read_cleaned_bookings
from parcelyard.streaming.runner import result_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    load_report_sql,
    run_sql,
    stop_at_commit,
    write_rows,
    write_text,
    write_warehouse,
)


def write_shuffled_input_files(warehouse, table_name, input_dir):
    """Split the table's rows randomly across two files to separate duplicates and put versions out of order."""
    rows = pq.read_table(table_path(warehouse, table_name)).to_pylist()
    random.Random(7).shuffle(rows)
    for part in range(2):
        write_rows(
            input_dir / table_name / f"{part}.parquet", table_name, rows[part::2]
        )
    return str(input_dir / table_name)


def remove_last_checkpoint_commit(store_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    last_commit = max(Path(store_dir, "checkpoint", "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restarts(job, store_dir, monkeypatch, commits_per_batch):
    with stop_at_commit(monkeypatch, 2 * commits_per_batch):
        job(files_per_batch=1)
    job(files_per_batch=1)
    remove_last_checkpoint_commit(store_dir)
    job(files_per_batch=1)


def assert_matches_report(result_df, warehouse, report_name):
    sql = load_report_sql()[report_name]
    assert_matches_sql(
        result_df.select(*run_sql(warehouse, sql).column_names), warehouse, sql
    )


def test_alert_fires_on_timeout_then_is_closed_and_retracted_by_new_scans(
    spark, tmp_path
):
    def at_hour(hour):
        return datetime(2021, 11, 1, hour)

    def ingest_scan(hour, status):
        row = {
            "history_id": hour,
            "stt_id": 1,
            "history_status": status,
            "history_created_at": str(at_hour(hour)),
        }
        write_rows(tmp_path / "inbox" / f"{hour}.parquet", "piece_scans", [row])
        streaming.run_scan_gap_stream(spark, f"{tmp_path}/inbox", store_dir)

    def get_alerts(hour):
        return get_alerts_as_of(
            result_table(spark, store_dir).read(),
            read_table(spark, warehouse, "parcels"),
            at_hour(hour),
        )

    store_dir = str(tmp_path / "store")
    ingest_scan(0, "BKD")
    # The booking reaches the warehouse only after the parcel's scan has been streamed.
    warehouse = write_warehouse(
        tmp_path / "warehouse", parcels=[{"stt_id": 1, "product": "ONEPACK"}]
    )
    assert_rows_equal(get_alerts(8), [])
    assert_rows_equal(get_alerts(9), [(1, at_hour(0), at_hour(8), None)])
    ingest_scan(15, "POD")
    assert_rows_equal(get_alerts(23), [(1, at_hour(0), at_hour(8), at_hour(15))])
    ingest_scan(8, "STI")
    assert_rows_equal(get_alerts(23), [])


def test_deduplication_state_table_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "SMALL_FILES", 3)
    state_table = Table(spark, str(tmp_path))
    for batch_id in [0, 1, 2, 2, 3, 4]:
        assert_rows_equal(
            runner.deduplicate_across_batches(
                spark.range(0, batch_id + 1, 1, 1), state_table, f"batch-{batch_id}"
            ),
            [(batch_id,)],
        )
    assert len(state_table.read().inputFiles()) <= 3 and state_table.read().count() == 5


def test_stream_without_input_produces_empty_result(spark, tmp_path):
    streaming.run_hub_hourly_stream(spark, f"{tmp_path}/inbox", f"{tmp_path}/store")
    assert_rows_equal(result_table(spark, f"{tmp_path}/store").read(), [])


def test_polling_stream_ingests_files_that_arrive_while_running(spark, tmp_path):
    history_table = result_table(spark, f"{tmp_path}/store")

    def write_file_and_wait(file_no):
        temp_file = tmp_path / "inbox" / "_draft"
        write_rows(
            temp_file,
            "piece_scans",
            [{"history_id": file_no, "loaded_at": datetime(2021, 11, file_no)}],
        )
        temp_file.rename(temp_file.with_name(f"{file_no}.parquet"))
        deadline = time.monotonic() + 120
        while not (history_table.exists() and history_table.read().count() == file_no):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job_paths = f"{tmp_path}/inbox", f"{tmp_path}/store"
        stream_future = pool.submit(
            streaming.run_piece_history_stream, spark, *job_paths, poll_seconds=1
        )
        try:
            write_file_and_wait(1)
            write_file_and_wait(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_booking_stream_cleans_each_report_exactly_once_including_late_arrivals(
    spark, tmp_path
):
    store_dir = str(tmp_path / "store")
    landing_dir = write_text(
        tmp_path / "landing",
        {"2021-11-02/20211102_a.csv": "STT No.\non time\non time\n"},
    )
    streaming.run_booking_report_stream(spark, landing_dir, store_dir)
    late_files = {
        "2021-11-01/20211101_a.csv": "STT No.\nlate\n",
        "2021-11-02/20211102_b.csv": "STT No.\nother desk\n",
        "2021-11-02/20211102_c.csv": "Address,Address 1\nhere,there\n",
    }
    write_text(tmp_path / "landing", late_files)
    streaming.run_booking_report_stream(spark, landing_dir, store_dir)
    remove_last_checkpoint_commit(store_dir)
    streaming.run_booking_report_stream(spark, landing_dir, store_dir)

    bookings_df = read_cleaned_bookings(spark, store_dir).selectExpr(
        "day(created_at)", "sttno"
    )
    assert_rows_equal(
        bookings_df, [(2, "on time"), (2, "on time"), (2, "other desk"), (1, "late")]
    )
    quarantined_df = (
        Table(spark, f"{store_dir}/quarantine/records")
        .read()
        .select("file_path", "reason")
    )
    assert_rows_equal(
        quarantined_df, [("2021-11-02/20211102_c.csv", "colliding_column_names")]
    )
