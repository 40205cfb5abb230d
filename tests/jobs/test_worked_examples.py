"""Test reports on small synthetic datasets against hand-computed results, covering both sides of each boundary."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from unittest.mock import patch

import pytest

from parcelyard.clock import SNAPSHOT_TIME
from parcelyard.operators.timeline import HOT_KEY_ROWS_SETTING
from parcelyard.plans import (
    monitoring,
    payments,
    retrieval,
    scans,
    sla,
    stuck,
    tracking,
)
from parcelyard.plans.payments import finance
from parcelyard.sinks.table import Table
from tests.support import assert_rows_equal, write_warehouse

_IDS = count()


def november_datetime(day, hour=0, minute=0, second=0):
    return datetime(2021, 11, day, hour, minute, second)


def table(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def scan(piece_id, scanned_at, hub, status="STI", meta=None):
    """Build a scan row for a single-piece parcel, using the piece ID as the parcel ID."""
    base_fields = {
        "history_id": next(_IDS),
        "stt_piece_id": piece_id,
        "stt_id": piece_id,
        "loaded_at": november_datetime(16),
    }
    scan_fields = {
        "history_location": hub,
        "history_status": status,
        "history_meta": meta,
    }
    return {**base_fields, **scan_fields, "history_created_at": str(scanned_at)}


def sheet(name, *rows):
    return [
        {"sheet": name, "row_no": row_no, "cells": list(cells)}
        for row_no, cells in enumerate(rows, 2)
    ]


def make_ledger(*entries):
    rows = [
        (transaction_id, *entry[:3], Decimal(entry[3]))
        for transaction_id, entry in enumerate(entries)
    ]
    return table(
        "pg_trx_id pg_trx_stt_no pg_trx_type pg_trx_activity pg_trx_amount",
        *rows,
        rows[0],
    )


def to_decimals(*amounts):
    return [None if amount is None else Decimal(amount) for amount in amounts]


def test_booking_charges_must_match_to_the_cent(spark, tmp_path):
    billed_parcels = [
        (0, "even"),
        (0, "even"),
        (1, "cent"),
        (2, "unpaid"),
        (3, "held"),
        (4, None),
    ]
    parcels = table(
        "stt_id stt_no stt_total_amount",
        *((*row, Decimal(10)) for row in billed_parcels),
    )
    entries = make_ledger(
        ("even", "booking", "debit", "15"),
        ("even", "booking_revert", "credit", "5"),
        ("cent", "booking", "debit", "10.01"),
        ("unpaid", "cod_fee", "debit", "10"),
        ("held", "booking", "hold", "10"),
        ("even ", "booking", "debit", "3"),
    )
    assert_rows_equal(
        payments.payment_booking_check(
            spark, write_warehouse(tmp_path, parcels=parcels, payment_ledger=entries)
        ),
        [
            ("cent", "amount_differs", *to_decimals("10.00", "10.01", "0.01")),
            ("unpaid", "not_charged", *to_decimals("10.00", None, "-10.00")),
            ("held", "amount_differs", *to_decimals("10.00", "0.00", "-10.00")),
            ("even ", "no_parcel", *to_decimals(None, "3.00", "3.00")),
        ],
    )


@pytest.mark.parametrize("busy_key_rows", ["4", "1000"])
def test_scans_after_last_ledger_entry_per_waybill_are_pruned_before_as_of_join(
    spark, tmp_path, configure, busy_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: busy_key_rows})
    parcels = table(
        "stt_id stt_no",
        (1, "shared"),
        (1, "shared"),
        (2, "shared"),
        (3, "moved"),
        (4, "free"),
        (5, None),
    )
    scan_history = table(
        "history_id stt_id history_created_at loaded_at",
        (10, 1, "2021-11-01 00:00:00", november_datetime(9)),
        (11, 2, "2021-11-03 00:00:00", november_datetime(9)),
        (12, 2, "2021-11-03 00:00:01", november_datetime(9)),
        (13, 3, "2021-11-01 00:00:00", november_datetime(9)),
        (13, 3, "2021-11-05 00:00:00", november_datetime(10)),
        (14, 3, "2021-11-01 00:00:00", november_datetime(9)),
        (14, 4, "2021-11-01 00:00:00", november_datetime(10)),
        (15, 5, "2021-11-01 00:00:00", november_datetime(9)),
        (16, None, "2021-11-01 00:00:00", november_datetime(9)),
    )
    entries = table(
        "pg_trx_id pg_trx_stt_no pg_trx_created_at",
        (0, "shared", november_datetime(2)),
        (1, "shared", november_datetime(3)),
        (1, "shared", november_datetime(3)),
        (2, "moved", november_datetime(3)),
        (3, "free", None),
        (4, None, november_datetime(3)),
        (5, "", november_datetime(3)),
    )
    warehouse = write_warehouse(
        tmp_path, parcels=parcels, piece_scans=scan_history, payment_ledger=entries
    )
    with patch.object(finance, "as_of_join", wraps=finance.as_of_join) as join_spy:
        result_df = payments.payment_status_as_of(spark, warehouse)
    assert_rows_equal(
        result_df.select("pg_trx_id", "history_id"),
        enumerate([10, 11, None, None, None, None]),
    )
    join_input_df = join_spy.call_args.args[1]
    assert_rows_equal(join_input_df.select("history_id"), [(10,), (11,)])


def test_refund_audit_includes_only_waybills_with_all_parcels_cancelled(
    spark, tmp_path
):
    statuses = [
        ("paid", "CNX"),
        ("owed", "CANX"),
        ("over", "STT REMOVE"),
        ("mixed", "CNX"),
        ("mixed", None),
    ]
    refunds = {"paid": "10", "owed": "9.99", "over": "10.01", "mixed": "1"}
    entries = make_ledger(
        *((waybill, "booking", "debit", "10") for waybill in refunds),
        *(
            (waybill, "booking_cancel", "credit", amount)
            for waybill, amount in refunds.items()
        ),
    )
    warehouse = write_warehouse(
        tmp_path, parcels=table("stt_no last_status", *statuses), payment_ledger=entries
    )
    expected = [
        ("owed", *to_decimals("10.00", "9.99", "0.01")),
        ("over", *to_decimals("10.00", "10.01", "-0.01")),
    ]
    assert_rows_equal(payments.cancel_refund_audit(spark, warehouse), expected)


def test_scan_matches_events_within_300_seconds_inclusive(spark, tmp_path):
    def at_offset(seconds):
        return november_datetime(1, 12, 1) + timedelta(seconds=seconds)

    def make_body(*events):
        history = [
            {"status_code": status, "datetime": str(at_offset(seconds))}
            for status, seconds in events
        ]
        return json.dumps({"stts": [{"history": history}]})

    boundary_body = make_body(
        ("STI", -301), ("STI", -300), ("STI", 300), ("STI", 301), ("POD", 0)
    )
    responses = [
        (1, "w", 200, boundary_body),
        (2, "w", 200, make_body(("POD", 0), ("POD", 0))),
        (3, "x", 200, make_body(("STI", 0))),
    ]
    warehouse = write_warehouse(
        tmp_path,
        parcels=table("stt_id stt_no", (1, "w")),
        piece_scans=[scan(1, at_offset(0), "A")],
        tracking_responses=table(
            "request_id sttno http_status body",
            *responses,
            (4, "w", 500, boundary_body),
        ),
    )
    gaps = [
        ("w", "STI", at_offset(-301), True, 1),
        ("w", "STI", at_offset(301), True, 1),
        ("w", "POD", at_offset(0), True, 2),
    ]
    assert_rows_equal(
        tracking.tracking_scan_gaps(spark, warehouse),
        [*gaps, ("x", "STI", at_offset(0), False, 1)],
    )


def test_simultaneous_departure_and_arrival_do_not_increase_peak_load(spark, tmp_path):
    dwell_intervals = [
        (november_datetime(1, 8), november_datetime(1, 10)),
        (november_datetime(1, 10), november_datetime(2, 9)),
    ]
    dwell_intervals += [
        (november_datetime(2, 8, 59, 59), november_datetime(2, 12)),
        (november_datetime(3), november_datetime(3)),
    ]
    staged_scans = [
        scan(piece_id, scanned_at, hub)
        for piece_id, interval in enumerate(dwell_intervals)
        for scanned_at, hub in zip(interval, "AB")
    ]
    peak_load_df = scans.hub_peak_load(
        spark, write_warehouse(tmp_path, piece_scans=staged_scans)
    )
    assert_rows_equal(
        peak_load_df,
        [("A", date(2021, 11, 1), 2, 1, 1, 1), ("A", date(2021, 11, 2), 1, 2, 2, 0)],
    )


def test_challenger_requires_two_strict_improvements_and_target_under_20_characters(
    spark, tmp_path
):
    near_vec, far_vec = [1.0, 0.0], [0.0, 1.0]

    def make_question(question_id, title, gold_base_vec):
        contexts = [
            ("other", False, near_vec, far_vec),
            (title, True, gold_base_vec, near_vec),
        ]
        return (
            question_id,
            [{"entities": ["Rome"]}],
            near_vec,
            near_vec,
            table("title is_gold base_vec challenger_vec", *contexts),
        )

    questions = [
        make_question(1, "rome".ljust(19), far_vec),
        make_question(2, "rome".ljust(20), far_vec),
        make_question(3, "ROME", near_vec),
    ]
    samples = table(
        "question_id sub_questions base_vec challenger_vec contexts", *questions
    )
    assert_rows_equal(
        retrieval.retrieval_model_vote(
            spark, write_warehouse(tmp_path, qa_samples=samples)
        ),
        [
            (1, 1, 2.0, 0, 2, "challenger"),
            (2, None, 2.0, 0, 1, "base"),
            (3, 1, 1.0, 0, 2, "challenger"),
        ],
    )


def make_next_day_parcels(*rows):
    """Build first-mile parcels. At 01:30, any last scanned before 18:00 has no full hour left of its 8-hour limit."""
    defaults = {
        "product": "ONEPACK",
        "last_status": "BKD",
        "stt_booked_at": november_datetime(15),
        "pos_code": "P",
    }
    return [
        {**defaults, **row}
        for row in table("stt_id stt_no stt_updated_at sender_phone", *rows)
    ]


def test_purge_removes_only_stuck_rows_with_closed_ticket_for_same_stage(
    spark, tmp_path
):
    stale_ts = november_datetime(15, 17, 59)
    recent_ts = november_datetime(15, 18)
    updated_at_by_waybill = {
        "closed": stale_ts,
        "still open": stale_ts,
        "other stage": stale_ts,
        "moving": recent_ts,
    }
    parcels = make_next_day_parcels(
        *(
            (stt_id, *row, None)
            for stt_id, row in enumerate(updated_at_by_waybill.items())
        )
    )
    tickets = [("closed", "First Mile", stale_ts), ("still open", "First Mile", None)]
    tickets += [
        ("other stage", "Linehaul", stale_ts),
        ("moving", "First Mile", stale_ts),
    ]
    warehouse = write_warehouse(
        tmp_path,
        parcels=parcels,
        validation_queue=table("stt_no stage closed_at", *tickets),
    )
    assert_rows_equal(
        stuck.stuck_case_purge(spark, warehouse).select("stt_no"),
        zip(["still open", "other stage", "moving"]),
    )


def test_opens_one_ticket_per_stuck_waybill_idempotently_with_latest_parcel_phones(
    spark, tmp_path
):
    stale_ts = november_datetime(15, 17, 59)
    recent_ts = november_datetime(15, 18)
    rows = [
        (1, "w", stale_ts, "811"),
        (2, "w", stale_ts, "822"),
        (3, "w", recent_ts, "833"),
    ]
    warehouse = write_warehouse(
        tmp_path / "warehouse",
        parcels=make_next_day_parcels(
            *rows, (4, "known", stale_ts, None), (5, None, stale_ts, None)
        ),
        validation_queue=table(
            "ticket_id stt_no stage closed_at", (-7, "known", "First Mile", stale_ts)
        ),
        sheet_rows=sheet("outlets", ("P", "62844"), ("P", "0855")),
    )
    ticket = (
        -8,
        "w",
        "First Mile",
        1,
        "0844",
        "0822",
        None,
        november_datetime(16, 1, 30),
        None,
    )
    for expected in ([ticket], []):
        assert_rows_equal(
            stuck.run_ticket_opening(
                spark, warehouse, f"{tmp_path}/queue", SNAPSHOT_TIME
            ),
            expected,
        )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/queue").read().select("ticket_id"), [(-7,), (-8,)]
    )


def test_recap_diff_compares_row_counts_at_second_precision(spark, tmp_path):
    created_at_by_id = {
        "same": november_datetime(1) + timedelta(milliseconds=999),
        "off": november_datetime(1),
        "twice": november_datetime(1),
    }
    recap_lines = [
        f"same;{november_datetime(1)}",
        f"off;{november_datetime(1, 0, 0, 1)}",
        f"twice;{november_datetime(1)}",
        f"twice;{november_datetime(1)}",
    ]
    warehouse = write_warehouse(
        tmp_path,
        shipments=table(
            "shipment_id created_at",
            *created_at_by_id.items(),
            ("early", datetime(2021, 9, 30, 23, 59, 59)),
        ),
        report_lines=table(
            "feed line_no line",
            *(("shipment_recap", *line) for line in enumerate(recap_lines, 2)),
        ),
    )
    differences = [
        ("off", november_datetime(1), 1, 0),
        ("off", november_datetime(1, 0, 0, 1), 0, 1),
        ("twice", november_datetime(1), 1, 2),
    ]
    assert_rows_equal(
        monitoring.recap_row_diff(spark, warehouse),
        [("shipment", *row) for row in differences],
    )


def test_waybill_reuse_audit_flags_bookings_within_30_days(spark, tmp_path):
    day_0 = datetime(2021, 10, 2)
    day_30 = november_datetime(1, 23, 59)
    day_31 = november_datetime(2)
    rows = [
        (1, "a", day_0, "POD"),
        (2, "a", day_30, "BKD"),
        (3, "b", day_0, None),
        (4, "b", day_31, "CNX"),
    ]
    rows += [
        (5, "copied", day_0, "BKD"),
        (5, "copied", day_0, "BKD"),
        (6, None, day_0, "BKD"),
        (7, None, day_0, "BKD"),
    ]
    warehouse = write_warehouse(
        tmp_path, parcels=table("stt_id stt_no stt_booked_at last_status", *rows)
    )
    expected = [("a", 2, 1, day_0, day_30, True), ("b", 2, 0, day_0, day_31, False)]
    assert_rows_equal(monitoring.waybill_reuse_audit(spark, warehouse), expected)


def test_district_alias_matching_ignores_only_case_spaces_tags_and_fourth_part(
    spark, tmp_path
):
    areas = [
        (1, "a,b,  c", "a,b,  c"),
        (2, "A, B (V), C, JAVA", "A, B, C"),
        (3, "A, B, CC", "A, B"),
        (4, "", None),
    ]
    warehouse = write_warehouse(
        tmp_path,
        parcels=table("stt_id fwd_area_origin fwd_area_dest", *areas, areas[0]),
        districts=table("name", ("A, B, C (P)",), ("A, B, C",), (" ",)),
    )
    expected = [("a,b,  c", "A, B, C", 2), ("A, B (V), C, JAVA", "A, B, C", 1)]
    assert_rows_equal(monitoring.district_alias_suggestions(spark, warehouse), expected)


def test_on_time_target_is_met_by_nine_of_ten_but_not_eight_of_nine(spark, tmp_path):
    transit_days_by_city = {"ten": [1] * 9 + [7], "nine": [2] * 8 + [7]}
    rows = [
        (
            next(_IDS),
            "A",
            city,
            "X",
            "desk",
            "POD",
            november_datetime(1),
            november_datetime(1 + days),
        )
        for city, transit_days in transit_days_by_city.items()
        for days in transit_days
    ]
    lanes = [("A", city, "X", "pos", "1-2") for city in transit_days_by_city]
    lane_columns = "estimate_sla_origin estimate_sla_destination estimate_sla_product estimate_sla_type estimate_sla"
    parcel_columns = "stt_id origin destination product created_name last_status stt_booked_at stt_pod_date"
    warehouse = write_warehouse(
        tmp_path,
        parcels=table(parcel_columns, *rows),
        lanes=table(lane_columns, *lanes),
    )
    assert_rows_equal(
        sla.promise_calibration(spark, warehouse),
        [("A", "ten", "X", 10, 9, -1), ("A", "nine", "X", 9, 8, 5)],
    )


def test_backlog_marks_parcel_overdue_after_due_date_and_excludes_it_on_close_date(
    spark, tmp_path
):
    rows = [
        (1, "A", "DEL", november_datetime(12), november_datetime(13), 1),
        (2, "A", "POD", november_datetime(11), november_datetime(14), 1),
        (3, "A", "POD", november_datetime(15, 8), november_datetime(15, 9), 0),
    ]
    parcels = table(
        "stt_id destination last_status stt_booked_at stt_updated_at quoted_days", *rows
    )
    backlog_df = stuck.backlog_history(
        spark, write_warehouse(tmp_path, parcels=parcels)
    )
    counts_by_day = {11: (1, 0), 12: (2, 0), 13: (2, 1), 14: (1, 1), 15: (1, 1)}
    assert_rows_equal(
        backlog_df,
        [("A", date(2021, 11, day), *counts) for day, counts in counts_by_day.items()],
    )


def test_route_adherence_deduplicates_consecutive_hubs_and_prefers_new_plan(
    spark, tmp_path
):
    routes = {1: "AABBC", 2: "AC", 3: "ABAC", 4: "AD", 5: "ABC"}
    parcel_rows = [
        (piece_id, "A", route[-1], "X", "DEL" if piece_id == 5 else "POD")
        for piece_id, route in routes.items()
    ]
    route_plans = [("A-C", "X", "A-C", "", "A-B-B-C", ""), ("A-C", "X", "A-B-C")]
    warehouse = write_warehouse(
        tmp_path,
        parcels=table("stt_id origin destination product last_status", *parcel_rows),
        piece_scans=[
            scan(piece_id, november_datetime(1), hub)
            for piece_id, route in routes.items()
            for hub in [*route, "", None]
        ],
        sheet_rows=sheet("network", *route_plans),
    )
    expected = [
        (1, "A-B-C", "new"),
        (2, "A-C", "old"),
        (3, "A-B-A-C", "off_plan"),
        (4, "A-D", "unplanned"),
    ]
    assert_rows_equal(
        sla.route_adherence(spark, warehouse).select(
            "stt_id", "actual_route", "verdict"
        ),
        expected,
    )


def test_manifest_reconciliation_tracks_pieces_through_next_cargo_scan_inclusive(
    spark, tmp_path
):
    manifest = json.dumps({"cargo_no": "M", "to": "B"})
    staged_scans = [
        scan(piece_id, november_datetime(1, piece_id), "A", "CARGO TRUCK", manifest)
        for piece_id in range(5)
    ]
    staged_scans += [
        scan(0, november_datetime(2), "C"),
        scan(0, november_datetime(3), "B"),
        scan(0, november_datetime(9), "B"),
    ]
    staged_scans += [scan(1, november_datetime(4), "B", "CARGO PLANE", manifest[:-1])]
    staged_scans += [
        scan(2, november_datetime(2), "C", "CARGO TRAIN", '{"cargo_no": 7, "to": "B"}'),
        scan(2, november_datetime(8), "B"),
    ]
    staged_scans += [scan(3, november_datetime(2), "A")]
    warehouse = write_warehouse(tmp_path / "warehouse", piece_scans=staged_scans)
    reconciled_df = scans.run_manifest_reconciliation(
        spark, warehouse, f"{tmp_path}/unreadable"
    )
    assert_rows_equal(
        reconciled_df,
        [("M", "A", "B", 5, 2, 1, 2, november_datetime(1), november_datetime(4))],
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/unreadable").read().select("stt_piece_id"),
        [(1,), (2,)],
    )
