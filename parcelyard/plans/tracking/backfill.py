"""Tracking backfill: query the tracking service for listed waybills and flatten the responses into events.

Under ``store``, a backfill maintains the ``answers`` table and writes the CSV folders ``events`` and ``unanswered``.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.delimited import SEMICOLON, SEMICOLON_REPORT
from parcelyard.functions.documents import valid_json
from parcelyard.operators.joins import join_lookup
from parcelyard.operators.ranking import last_row, with_global_row_number
from parcelyard.operators.records import body_lines
from parcelyard.plans.reports.landing import restore_feed
from parcelyard.plans.tracking.answers import (
    HEADER_FIELDS,
    explode_events,
    with_parsed_parcel,
)
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.csv import write_csv
from parcelyard.sinks.table import Table
from parcelyard.sources.landing import read_csv, read_records
from parcelyard.sources.service import Lookup
from parcelyard.sources.warehouse import read_table


def recorded_lookup(responses: DataFrame) -> Lookup:
    """Build a lookup that replays each waybill's latest successful recorded response without sending requests."""

    def lookup(keys: DataFrame) -> DataFrame:
        status = F.col("http_status")
        attempts = responses.select(
            F.col("sttno").alias("key"),
            status.eqNullSafe(200).alias("ok"),
            "fetched_at",
            "request_id",
            status,
            "body",
        )
        best_attempts = last_row(attempts, ["key"], ["ok", "fetched_at", "request_id"])
        failure_message = F.coalesce(
            F.concat(F.lit("HTTP "), status.cast("string")), F.lit("timeout")
        )
        error = F.when(F.col("ok").isNull(), "never asked").when(
            ~F.col("ok"), failure_message
        )
        results = keys.join(best_attempts, "key", "left")
        return results.select(
            "key",
            F.when(F.col("ok"), F.col("body")).alias("body"),
            error.alias("error"),
        )

    return lookup


def parse_key_files(records: DataFrame) -> DataFrame:
    """Extract waybills (``sttno``) from the first field of key files, numbered in file and line order (``key_no``)."""
    keys = body_lines(records).select(
        "file_path", "line_no", SEMICOLON_REPORT.split("line")[0].alias("sttno")
    )
    return with_global_row_number(
        keys.filter(F.col("sttno") != ""), ["file_path", "line_no"], "key_no"
    ).select("key_no", "sttno")


def fetch_missing_responses(
    keys: DataFrame, lookup: Lookup, response_table: Table, keys_per_wave: int | None
) -> None:
    """Look up each distinct key that has no valid JSON response stored.

    Keys are hash-partitioned into waves of requests, and each wave's responses are upserted before the next starts.
    """
    pending = keys.select(F.col("sttno").alias("key")).distinct()
    if response_table.exists():
        pending = pending.join(
            response_table.read().filter(valid_json("body").isNotNull()),
            "key",
            "left_anti",
        )
    pending = materialize(pending, "pending-keys")
    num_waves = (
        max(1, math.ceil(pending.count() / keys_per_wave)) if keys_per_wave else 1
    )
    for wave in range(num_waves):
        response_table.replace_by_key(
            lookup(pending.filter(F.pmod(F.xxhash64("key"), F.lit(num_waves)) == wave)),
            ["key"],
        )


def tracking_events(responses: DataFrame, keys_per_batch: int) -> DataFrame:
    """Return one row per key and history event, with the response's header fields and the key's batch number."""
    return explode_events(responses).select(
        "key_no",
        "event_no",
        F.expr(f"(key_no - 1) div {keys_per_batch} + 1").alias("batch"),
        "sttno",
        *(f"parcel.{name}" for name in HEADER_FIELDS),
        "event.*",
    )


def get_failed_keys(responses: DataFrame) -> DataFrame:
    """Return the keys that produced no events, with the failure reason and any lookup error."""
    reason = (
        F.when(F.col("body").isNull(), "no_answer")
        .when(F.col("document").isNull(), "invalid_json")
        .when(F.col("parcel").isNull(), "no_parcel")
        .otherwise("no_history")
    )
    failed_keys = responses.filter(
        F.coalesce(F.array_size("parcel.history"), F.lit(0)) == 0
    )
    return failed_keys.select("key_no", "sttno", reason.alias("reason"), "error")


def run_tracking_backfill(
    spark: SparkSession,
    key_files: str,
    lookup: Lookup,
    store: str,
    keys_per_batch: int = 2,
    keys_per_wave: int | None = 1_000_000,
    folder_per_batch: bool = False,
) -> DataFrame:
    """Look up the waybills listed in the files under ``key_files``, and write and return their history events.

    A restart fetches only keys without a valid response, so an interruption loses at most one wave of requests. The
    batch number is written as a column unless ``folder_per_batch`` is set, which is only suitable for large batches.
    """
    if keys_per_batch < 1:
        raise ValueError("keys_per_batch must be at least 1")
    keys = parse_key_files(read_records(spark, key_files, None, SEMICOLON_REPORT))
    response_table = Table(spark, f"{store}/answers")
    fetch_missing_responses(keys, lookup, response_table, keys_per_wave)
    responses = with_parsed_parcel(
        join_lookup(keys, response_table.read(), {"key": "sttno"})
    )
    events = materialize(tracking_events(responses, keys_per_batch), "tracking-events")
    write_csv(events, store, "events", by="batch" if folder_per_batch else None)
    write_csv(get_failed_keys(responses), store, "unanswered")
    return events


def tracking_backfill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the history events of all listed waybills in numbered batches, using the recorded responses."""
    return _backfill_from_recorded_responses(
        spark, warehouse, new_scratch_folder(spark, "backfill")
    )


def tracking_backfill_failures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the listed waybills that produced no backfill events, with the reason, for manual follow-up."""
    store = new_scratch_folder(spark, "backfill")
    _backfill_from_recorded_responses(spark, warehouse, store)
    return read_csv(
        spark,
        f"{store}/unanswered",
        "key_no bigint, sttno string, reason string, error string",
        SEMICOLON,
    )


def _backfill_from_recorded_responses(
    spark: SparkSession, warehouse: str, store: str
) -> DataFrame:
    """Run the backfill in a single wave, since replaying recorded responses takes one join and sends no requests."""
    lookup = recorded_lookup(read_table(spark, warehouse, "tracking_responses"))
    key_files = restore_feed(spark, warehouse, "backfill_keys")
    return run_tracking_backfill(spark, key_files, lookup, store, keys_per_wave=None)
