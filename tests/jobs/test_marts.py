"""Test table maintenance jobs: side outputs, and safety under interruptions and reruns."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from parcelyard.clock import SNAPSHOT_TIME, get_recent_run_times
from parcelyard.plans import customers, payments, scans, sla, stuck
from parcelyard.plans.payments.wide import EXPECTED_TYPES
from parcelyard.sinks.table import SMALL_TABLE_SETTING, Table
from parcelyard.sources.warehouse import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_rows,
    load_report_sql,
    measure_shuffle_bytes,
    write_text,
    write_warehouse,
)


def build_sla_mart(spark, warehouse, output_dir):
    sla.run_sla_mart(spark, warehouse, f"{output_dir}/table", SNAPSHOT_TIME)


def age_mart(spark, warehouse, output_dir):
    for run_time in get_recent_run_times(SNAPSHOT_TIME, 3, every_days=7):
        sla.run_age_mart(spark, warehouse, f"{output_dir}/table", run_time)


def build_stuck_parcels(spark, warehouse, output_dir):
    stuck.run_stuck_parcels(
        spark,
        warehouse,
        f"{output_dir}/table",
        f"{output_dir}/queue",
        f"{output_dir}/out.csv",
        SNAPSHOT_TIME,
    )


def open_parcels(spark, warehouse, output_dir):
    for run_time in get_recent_run_times(SNAPSHOT_TIME, 3):
        stuck.run_open_parcel_refresh(spark, warehouse, f"{output_dir}/table", run_time)


def build_crm_feed(spark, warehouse, output_dir):
    for day in (14, 15):
        customers.run_crm_feed(
            spark,
            warehouse,
            f"{output_dir}/table",
            f"{output_dir}/exports",
            date(2021, 11, day),
        )


def build_scan_history(spark, warehouse, output_dir):
    job_args = (
        read_table(spark, warehouse, "piece_scans"),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
    )
    scans.run_piece_history_load(spark, *job_args, loads_before=datetime(2021, 11, 10))
    scans.run_piece_history_load(spark, *job_args, loads_from=datetime(2021, 11, 10))


def test_sla_mart_has_80_columns_and_all_seven_outcomes(spark, warehouse):
    mart_df = sla.sla_mart(spark, warehouse)
    assert len(mart_df.columns) == 80
    assert mart_df.select("on_process").distinct().count() == 7


def make_recent_parcel(stt_id, **overrides):
    return {
        "stt_id": stt_id,
        "created_name": "desk",
        "stt_booked_at": datetime(2021, 11, 10),
        **overrides,
    }


def scan(history_id, stt_id, status, scanned_at, hub=None, load=1):
    scan_fields = {
        "history_status": status,
        "history_location": hub,
        "history_created_at": str(scanned_at),
    }
    return {
        "history_id": history_id,
        "stt_id": stt_id,
        "loaded_at": datetime(2020, 1, load),
        **scan_fields,
    }


def test_sla_mart_keeps_one_row_per_parcel_on_shared_waybill_sorted_by_lane(
    spark, tmp_path
):
    parcels = [
        make_recent_parcel(
            n, stt_no="same", origin=f"o{n * 7 % 10}", destination=f"d{n % 9}"
        )
        for n in range(1000)
    ]
    cargo_scans = [
        scan(n, n, "CARGO TRUCK", datetime(2021, 11, 11), f"hub{n}")
        for n in range(1000)
    ]
    mart_df = sla.sla_mart(
        spark, write_warehouse(tmp_path, parcels=parcels, piece_scans=cargo_scans)
    )
    assert_rows_equal(
        mart_df.select("stt_id", "first"), [(n, f"hub{n}") for n in range(1000)]
    )
    for file in mart_df.inputFiles():
        lanes = spark.read.parquet(file).select("origin", "destination").collect()
        assert lanes == sorted(lanes)


def test_sla_mart_handles_reassigned_scans_and_reports_previous_leg(spark, tmp_path):
    def at_hour(hour):
        return datetime(2021, 11, 11, hour)

    legs = [
        ("CARGO TRUCK", "A"),
        ("CARGO TRAIN", "B"),
        ("CARGO PLANE", "B"),
        ("CARGO PLANE", "B"),
        ("STI-DEST", "C"),
    ]
    staged_scans = [
        scan(n, 1, status, at_hour(n), hub) for n, (status, hub) in enumerate(legs)
    ]
    staged_scans += [
        scan(10, 2, "BKD", datetime(2019, 1, 1)),
        scan(11, 2, "CARGO TRUCK", at_hour(1), "A"),
    ]
    reassigned_out = [
        scan(20, 1, "STI", at_hour(5)),
        scan(20, 99, "STI", at_hour(5), load=2),
    ]
    reassigned_in = [
        scan(21, 99, "STI", at_hour(6)),
        scan(21, 2, "STI", at_hour(7), load=2),
    ]
    tables = {
        "parcels": [make_recent_parcel(1), make_recent_parcel(2)],
        "piece_scans": staged_scans + reassigned_out + reassigned_in,
    }
    mart_df = sla.sla_mart(spark, write_warehouse(tmp_path, **tables))
    assert_rows_equal(
        mart_df.select(
            "stt_id",
            "bkd",
            "sti",
            "last_cargo_type",
            "last_cargo_arr",
            "lag_moda",
            "lag_route",
        ),
        [
            (1, None, None, "CARGO PLANE", at_hour(4), "CARGO TRAIN", "B-B"),
            (2, datetime(2019, 1, 1), at_hour(7), "CARGO TRUCK", None, None, None),
        ],
    )


def test_stuck_parcels_exports_flagged_tickets_and_normalizes_each_phone_once(
    spark, tmp_path
):
    # A synthetic phone number that becomes null if normalized twice.
    tickets = [
        {"ticket_id": n, "flag": flag, "mitra_phone": "+62-841"}
        for n, flag in enumerate([1, 0, None])
    ]
    warehouse = write_warehouse(tmp_path / "warehouse", validation_queue=tickets)
    for _ in range(2):
        build_stuck_parcels(spark, warehouse, tmp_path)
    assert [
        (row["ticket_id"], row["mitra_phone"])
        for row in read_csv_rows(tmp_path / "out.csv")
    ] == [("0", "+62841")]

    copy_path = str(tmp_path / "copy")
    customers.run_queue_copy(spark, warehouse, copy_path)
    for _ in range(2):
        customers.run_phone_cleanse(
            spark, copy_path, ["mitra_phone"], run_name="monday"
        )
    assert_rows_equal(
        Table(spark, copy_path).read().select("mitra_phone"), [("+62841",)] * 3
    )


def test_crm_feed_refreshes_existing_rows_and_drops_empty_export_partitions(
    spark, tmp_path
):
    def run_feed(day, waybills, outlets):
        rows = [
            {
                "stt_no": waybill,
                "pos_code": waybill,
                "stt_booked_at": datetime(2021, 11, day),
            }
            for waybill in waybills
        ]
        sheet_rows = [
            {"sheet": "outlets", "row_no": 2 + n, "cells": list(row)}
            for n, row in enumerate(outlets.items())
        ]
        warehouse = write_warehouse(
            tmp_path / f"warehouse{day}", parcels=rows, sheet_rows=sheet_rows
        )
        customers.run_crm_feed(
            spark,
            warehouse,
            f"{tmp_path}/table",
            f"{tmp_path}/exports",
            date(2021, 11, day),
        )

    run_feed(2, "ab", {"a": "first", "b": "kept"})
    run_feed(5, "c", {})
    run_feed(8, "c", {"a": "second"})
    rows_by_partition = {
        partition_dir.name: sorted(
            (row["stt_number"], row["pos_phone"])
            for row in read_csv_rows(partition_dir)
        )
        for partition_dir in (tmp_path / "exports" / "crm_feed").glob("stt_date=*")
    }
    assert rows_by_partition == {
        "stt_date=2021-11-01": [("a", "second"), ("b", "kept")],
        "stt_date=2021-11-07": [("c", "0")],
    }


def test_history_load_quarantines_invalid_values_and_rejects_missing_columns(
    spark, tmp_path
):
    loaded_at = datetime(2021, 11, 2, 1, 30)
    row = {
        "history_id": 7,
        "loaded_at": loaded_at,
        "stt_piece_no": "N/A",
        "stt_piece_width": "",
        "stt_piece_height": "2",
    }
    warehouse = write_warehouse(tmp_path / "warehouse", piece_scans=[row])
    for _ in range(2):
        build_scan_history(spark, warehouse, tmp_path)
    assert_rows_equal(
        Table(spark, f"{tmp_path}/quarantine/values").read(),
        [(str(loaded_at), "7", "stt_piece_no", "N/A")],
    )
    failures = [{"column_name": "stt_piece_no", "value": "N/A"}]
    assert_rows_equal(
        Table(spark, f"{tmp_path}/table").read().select("loaded_at", "failures"),
        [(loaded_at, failures)],
    )

    missing_column_df = read_table(spark, warehouse, "piece_scans").drop("history_meta")
    with pytest.raises(ValueError, match="lacks the columns history_meta"):
        scans.run_piece_history_load(
            spark, missing_column_df, f"{tmp_path}/other", f"{tmp_path}/quarantine"
        )


def test_payment_pipeline_from_change_feed_to_wide_export(spark, tmp_path):
    def make_entry(waybill, transaction_type, amount, activity, day):
        values = (
            waybill,
            transaction_type,
            Decimal(amount),
            activity,
            datetime(2021, 11, day),
        )
        return dict(zip(payments.latest.ENTRY_COLUMNS, values))

    def refresh_payments(run_name, ledger, changed_waybills):
        warehouse = write_warehouse(tmp_path / run_name, payment_ledger=ledger)
        changes_df = spark.createDataFrame(
            [(waybill,) for waybill in changed_waybills], "pg_trx_stt_no string"
        )
        payments.run_payment_latest(
            spark, warehouse, changes_df, f"{tmp_path}/latest", f"{tmp_path}/latest.csv"
        )
        payments.run_payment_spread(spark, f"{tmp_path}/latest", f"{tmp_path}/spread")

    initial_entries = [
        make_entry("007", "booking", 5, "debit", 2),
        make_entry("008", "booking", 5, "credit", 2),
    ]
    new_entries = [
        make_entry("007", "booking", amount, "debit", day)
        for amount, day in [(99, 1), (10, 3), (30, 3)]
    ]
    new_entries += [
        make_entry("007", "crate_fee", 4, "hold", 3),
        make_entry("008", "booking", 77, "debit", 3),
    ]
    refresh_payments("monday", initial_entries, ["007", "008"])
    refresh_payments("tuesday", initial_entries + new_entries, ["007", None])
    spread_df = (
        Table(spark, f"{tmp_path}/spread").read().select("pg_trx_stt_no", "booking")
    )
    expected_amounts = [
        ("007", "10.00"),
        ("007", "30.00"),
        ("007", "0.00"),
        ("008", "-5.00"),
    ]
    assert_rows_equal(
        spread_df, [(waybill, Decimal(amount)) for waybill, amount in expected_amounts]
    )

    payments.run_payment_wide(spark, f"{tmp_path}/latest.csv", str(tmp_path))
    wide_rows = {
        row["pg_trx_stt_no"]: row for row in read_csv_rows(tmp_path / "payment_wide")
    }
    assert list(wide_rows["007"]) == [
        "pg_trx_stt_no",
        "booking",
        "crate_fee",
        *EXPECTED_TYPES[1:],
    ]
    assert [
        wide_rows["007"]["booking"],
        wide_rows["007"]["crate_fee"],
        wide_rows["008"]["crate_fee"],
    ] == ["20.0", "-4.0", "0.0"]


def test_pivot_fails_on_truncated_export_before_writing(spark, tmp_path):
    (tmp_path / "latest.csv").write_text(
        "header\n007;booking;5.00;debit;2021-11-02 00:00:00\n008;book"
    )
    with pytest.raises(Exception, match="too_few_fields in line 3 of latest.csv"):
        payments.run_payment_wide(spark, f"{tmp_path}/latest.csv", str(tmp_path))
    assert not (tmp_path / "payment_wide").exists()


def test_branch_master_load_exports_table_and_requires_key_columns(
    spark, warehouse, tmp_path
):
    customers.run_branch_master_load(
        spark, warehouse, f"{tmp_path}/table", str(tmp_path), cells="A1:C20"
    )
    exported_rows = read_csv_rows(tmp_path / "branch_master")
    assert list(exported_rows[0]) == ["customer_branch_code", "branch_name"]
    assert len(exported_rows) == Table(spark, f"{tmp_path}/table").read().count() <= 19
    with pytest.raises(ValueError, match="lacks the columns NO., CUSTOMER_BRANCH_CODE"):
        customers.run_branch_master_load(
            spark, warehouse, f"{tmp_path}/table", str(tmp_path), sheet="islands"
        )


def test_branch_master_load_reads_whole_sheet_without_cell_range(spark, tmp_path):
    cells = {
        1: ["NO.", "CUSTOMER_BRANCH_CODE", *"CDEFGHIJK"],
        50_001: ["1", "late", *"cdefghijk"],
    }
    rows = [
        {"sheet": "branches", "row_no": row_no, "cells": row}
        for row_no, row in cells.items()
    ]
    warehouse = write_warehouse(tmp_path / "warehouse", sheet_rows=rows)
    customers.run_branch_master_load(
        spark, warehouse, f"{tmp_path}/table", str(tmp_path)
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/table").read().select("customer_branch_code", "k"),
        [("late", "k")],
    )


def test_invalid_scan_values_are_quarantined_regardless_of_batching(spark, tmp_path):
    # The scans and their invalid values are synthetic.
    first_load = datetime(2021, 11, 1)
    second_load = datetime(2021, 11, 2)
    versions = [
        (1, first_load, "N/A"),
        (1, first_load, "N/A"),
        (2, first_load, "12,5"),
        (1, second_load, "3"),
        (3, second_load, "wide"),
    ]
    rows = [
        {"history_id": key, "loaded_at": loaded_at, "stt_piece_width": width}
        for key, loaded_at, width in versions
    ]
    staged_df = read_table(
        spark, write_warehouse(tmp_path / "warehouse", piece_scans=rows), "piece_scans"
    )
    expected = [
        (str(key), str(loaded_at), width)
        for key, loaded_at, width in versions
        if width != "3"
    ]

    def load_and_read_quarantine(scenario, **load_range):
        scans.run_piece_history_load(
            spark,
            staged_df,
            f"{tmp_path}/{scenario}/table",
            f"{tmp_path}/{scenario}/aside",
            **load_range,
        )
        return (
            Table(spark, f"{tmp_path}/{scenario}/aside/values")
            .read()
            .select("key", "load", "value")
        )

    load_and_read_quarantine("nightly", loads_before=second_load)
    assert_rows_equal(
        load_and_read_quarantine("nightly", loads_from=second_load), expected
    )
    assert_rows_equal(load_and_read_quarantine("nightly"), expected)
    assert_rows_equal(load_and_read_quarantine("at_once"), expected)


def test_history_load_shuffles_full_rows_only_for_redelivered_scans(
    spark, tmp_path, configure
):
    configure({SMALL_TABLE_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_by_day = {
        1: range(4000),
        2: [*range(0, 4000, 100)] * 2,
        17: range(0, 4000, 150),
    }
    # Use random synthetic remarks so that they do not compress.
    rng = Random(1)
    rows = [
        {
            "history_id": key,
            "loaded_at": datetime(2021, 11, day),
            "history_remarks": rng.randbytes(500).hex(),
        }
        for day, keys in keys_by_day.items()
        for key in keys
    ]
    warehouse = write_warehouse(tmp_path / "warehouse", piece_scans=rows)
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: build_scan_history(spark, warehouse, tmp_path)
        )
        < len(rows) * 1000 / 5
    )
    history_df = Table(spark, f"{tmp_path}/table").read().drop("loaded_at", "failures")
    assert_matches_sql(history_df, warehouse, load_report_sql()["piece_history_load"])
