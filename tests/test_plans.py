"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from parcelyard import catalog
from parcelyard.clock import SNAPSHOT_DATE, SNAPSHOT_TIME
from parcelyard.operators.timeline import HOT_KEY_ROWS_SETTING
from parcelyard.plans import monitoring, payments, retrieval, scans
from parcelyard.plans.customers.feed import build_feed_batch
from parcelyard.plans.sla.mart import build_mart_batch
from parcelyard.plans.stuck.mart import filter_open_by_latest_scan, build_stuck_batch
from parcelyard.sources.warehouse import read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_date_filters_are_pushed_down_to_parquet_scan(spark, warehouse, plan_of):
    batch_dfs = [
        build_mart_batch(spark, warehouse, SNAPSHOT_TIME),
        build_stuck_batch(spark, warehouse, SNAPSHOT_TIME),
        build_feed_batch(read_table(spark, warehouse, "parcels"), SNAPSHOT_DATE),
    ]
    for df in batch_dfs:
        assert re.search(
            r"PushedFilters: \[[^]]*GreaterThanOrEqual\(stt_booked_at", plan_of(df)
        )


def test_scans_are_filtered_to_batch_parcels_before_deduplication(
    spark, warehouse, plan_of
):
    tables = (read_table(spark, warehouse, name) for name in ("parcels", "piece_scans"))
    for df in (
        build_mart_batch(spark, warehouse, SNAPSHOT_TIME),
        filter_open_by_latest_scan(*tables, SNAPSHOT_TIME),
    ):
        dedup_match = re.search(
            r"(?s)partial_max_by\(struct\(stt_id(.*?)FileScan([^\n]*)", plan_of(df)
        )
        assert (
            "LeftSemi" in dedup_match[1]
            and "GreaterThanOrEqual(history_id" in dedup_match[2]
        )


def test_open_waybill_filter_precedes_budget_lookup_joins(spark, warehouse, plan_of):
    joins = re.findall(
        r"Join \[(\w+)#.*(LeftOuter|LeftSemi)",
        plan_of(build_stuck_batch(spark, warehouse, SNAPSHOT_TIME)),
    )
    assert joins[-2:] == [("fwd_area_origin", "LeftOuter"), ("stt_no", "LeftSemi")]


def test_unused_columns_and_nested_fields_are_pruned(spark, warehouse, plan_of):
    assert "history_remarks" not in plan_of(
        build_mart_batch(spark, warehouse, SNAPSHOT_TIME)
    )
    assert "package_id" not in plan_of(monitoring.load_reconciliation(spark, warehouse))
    assert not re.search(
        r"ReadSchema: .*(title|text):",
        plan_of(retrieval.question_metrics(spark, warehouse)),
    )


def test_per_question_passage_ranking_does_not_shuffle(spark, warehouse, plan_of):
    assert "Exchange" not in plan_of(retrieval.top_passages(spark, warehouse))


def test_status_intervals_shuffle_once_for_deduplication_and_once_by_piece(
    spark, warehouse, plan_of
):
    assert (
        plan_of(scans.piece_status_intervals(spark, warehouse)).count("Exchange") == 2
    )


def test_parcel_joins_reuse_partitioning_on_both_sides(spark, warehouse, plan_of):
    for report in (scans.parcel_milestones, scans.weight_audit):
        assert plan_of(report(spark, warehouse)).count("Exchange") == 3


def test_entries_with_waybill_share_one_shuffle_for_deduplication_and_status_lookup(
    spark, warehouse, plan_of
):
    plan = plan_of(payments.payment_status_as_of(spark, warehouse))
    # Only entries missing a waybill or timestamp are shuffled by pg_trx_id.
    assert plan.count("Exchange hashpartitioning(pg_trx_id") == 1
    assert plan.count("Window [") == 1 and "xxhash64" not in plan


def test_hot_and_regular_keys_share_one_pass_over_scan_history(
    spark, warehouse, plan_of, configure
):
    configure({HOT_KEY_ROWS_SETTING: "40"})
    plan = plan_of(payments.payment_status_as_of(spark, warehouse))
    assert "busy-keys" in plan and "piece_scans" not in plan


def test_large_plans_avoid_forced_broadcasts_cross_joins_single_partitions_and_python_udfs(
    spark, warehouse, plan_of
):
    names = [
        "hub_peak_load",
        "tracking_scan_gaps",
        "report_footer_check",
        "lookup_gap_audit",
        "sla_attainment",
    ]
    dfs = [
        build_mart_batch(spark, warehouse, SNAPSHOT_TIME),
        payments.payment_status_as_of(spark, warehouse),
    ]
    for df in dfs + [catalog.reports()[name](spark, warehouse) for name in names]:
        assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan_of(df))
