"""Streaming ledger jobs: the latest entries per waybill, and whether each booking is charged on time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import cast_money
from parcelyard.functions.times import add_hours, truncate_time
from parcelyard.operators.joins import aggregate_by_keys, semi_join
from parcelyard.plans.payments.latest import ENTRY_COLUMNS, WAYBILL, get_latest_entries
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.table import Table
from parcelyard.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    deduplicate_across_batches,
    run_foreach_batch,
    replay,
    create_replay_inbox,
    result_table,
)

_BOOKING_COLUMNS = ["stt_id", "stt_no", "stt_booked_at"]
_CHARGE_COLUMNS = ["pg_trx_id", "stt_no", "charged_at", "amount"]


def run_payment_latest_stream(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Maintain the latest ledger entries per waybill and type, along with each waybill's latest load time.

    A superseded entry can never become the latest again, so the stored entries and the new batch are enough to
    compute the result without rereading history.
    """
    waybills_table = Table(spark, f"{store}/waybills")
    latest_table = result_table(spark, store)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        refresh_times = batch_df.select(
            WAYBILL, F.col("loaded_at").alias("refreshed_at")
        ).dropna(subset=WAYBILL)
        waybills_table.merge(refresh_times, [WAYBILL], _get_latest_refresh, step)
        changed_keys = refresh_times.select(WAYBILL)
        entries = batch_df.select(*ENTRY_COLUMNS)
        if latest_table.exists():
            entries = entries.union(
                latest_table.rows_with(changed_keys).select(*ENTRY_COLUMNS)
            )
        updates = get_latest_entries(entries).join(
            waybills_table.rows_around(changed_keys), WAYBILL
        )
        latest_table.replace_by_key(updates, [WAYBILL], step=step)

    run_foreach_batch(
        read_table_stream(spark, inbox, "payment_ledger", files_per_batch),
        store,
        process_batch,
        poll_seconds,
    )


def with_first_hour_charges(bookings: DataFrame, charges: DataFrame) -> DataFrame:
    """Add the count, total and earliest time of the charges on each waybill in the hour after its booking.

    That interval spans two clock hours. Each part is computed from running totals within its clock hour, which
    avoids a many-to-many join when multiple bookings and charges share a waybill.
    """
    probes = _build_window_probes(bookings)
    charges_by_time = charges.groupBy("stt_no", F.col("charged_at").alias("time")).agg(
        F.count("*").alias("entries"), F.sum("amount").alias("amount")
    )
    timeline = probes.unionByName(charges_by_time, allowMissingColumns=True).withColumn(
        "hour", truncate_time("time", "hour")
    )
    partial_totals = F.when(
        F.col("looks_back"), _hourly_running_totals(F.asc("time"))
    ).otherwise(_hourly_running_totals(F.desc("time")))
    booking_totals = aggregate_by_keys(
        timeline.withColumn("part", partial_totals).dropna(subset="stt_booked_at"),
        ["stt_no", "stt_booked_at"],
        F.sum("part.entries").alias("charges"),
        F.sum("part.amount").alias("charged"),
        F.min("part.earliest").alias("first_charge_at"),
    )
    return bookings.join(booking_totals, ["stt_no", "stt_booked_at"], "left").select(
        *bookings.columns,
        F.coalesce("charges", F.lit(0)).alias("charges"),
        cast_money(F.coalesce("charged", F.lit(0))).alias("charged"),
        "first_charge_at",
    )


def run_booking_payment_stream(
    spark: SparkSession,
    parcel_inbox: str,
    ledger_inbox: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Match booked parcels with their booking charges as both arrive, in either order and with any delay."""
    parcels = read_table_stream(spark, parcel_inbox, "parcels", files_per_batch)
    ledger = read_table_stream(spark, ledger_inbox, "payment_ledger", files_per_batch)
    debits = ledger.filter(
        (F.col("pg_trx_type") == "booking") & (F.col("pg_trx_activity") == "debit")
    )
    combined_stream = parcels.select(*_BOOKING_COLUMNS).unionByName(
        debits.select("pg_trx_id", WAYBILL, "pg_trx_created_at", "pg_trx_amount").toDF(
            *_CHARGE_COLUMNS
        ),
        allowMissingColumns=True,
    )
    charges_table = Table(spark, f"{store}/charges")
    bookings_table = result_table(spark, store)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        new_charges = deduplicate_across_batches(
            batch_df.select(*_CHARGE_COLUMNS).dropna(subset=["stt_no", "charged_at"]),
            charges_table,
            step,
        )
        bookings = batch_df.select(*_BOOKING_COLUMNS).dropna(subset="stt_booked_at")
        if bookings_table.exists():
            candidate_bookings = bookings_table.rows_around(
                new_charges.select(
                    F.explode(_hour_until("charged_at")).alias("stt_booked_at")
                )
            )
            bookings = bookings.union(
                semi_join(candidate_bookings, new_charges.select("stt_no")).select(
                    *_BOOKING_COLUMNS
                )
            )
        bookings = materialize(bookings.distinct(), "bookings")
        candidate_charges = charges_table.rows_around(
            bookings.select(F.explode(_hour_from("stt_booked_at")).alias("charged_at"))
        )
        candidate_charges = semi_join(candidate_charges, bookings.select("stt_no"))
        bookings_table.replace_by_key(
            with_first_hour_charges(bookings, candidate_charges), ["stt_id"], step=step
        )

    run_foreach_batch(combined_stream, store, process_batch, poll_seconds)


def payment_latest_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay all loads and return the latest ledger entries per waybill and type."""
    return replay(spark, warehouse, "payment_ledger", run_payment_latest_stream)


def booking_payment_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay all loads and return each booked parcel with its first-hour charges, including uncharged parcels."""
    parcel_inbox, parcel_batch_size = create_replay_inbox(spark, warehouse, "parcels")
    ledger_inbox, ledger_batch_size = create_replay_inbox(
        spark, warehouse, "payment_ledger"
    )
    store = new_scratch_folder(spark, "stream")
    run_booking_payment_stream(
        spark,
        parcel_inbox,
        ledger_inbox,
        store,
        max(parcel_batch_size, ledger_batch_size),
    )
    return result_table(spark, store).read().drop("stt_booked_at")


def _get_latest_refresh(waybills: DataFrame) -> DataFrame:
    return waybills.groupBy(WAYBILL).agg(F.max("refreshed_at").alias("refreshed_at"))


def _build_window_probes(bookings: DataFrame) -> DataFrame:
    """Build two probe rows per booking: forward-looking at the booking time, and backward-looking an hour later."""
    booking_keys = bookings.select("stt_no", "stt_booked_at").dropna().distinct()
    boundaries = booking_keys.select(
        "*", F.posexplode(_hour_from("stt_booked_at")).alias("end", "time")
    )
    return boundaries.withColumn("looks_back", F.col("end") == 1).drop("end")


def _hourly_running_totals(order_by: Column) -> Column:
    """Compute running charge totals per waybill and clock hour, including rows that tie on ``order_by``."""
    window = Window.partitionBy("stt_no", "hour").orderBy(order_by)
    return F.struct(
        F.sum("entries").over(window).alias("entries"),
        F.sum("amount").over(window).alias("amount"),
        F.min(F.when(F.col("entries") > 0, F.col("time")))
        .over(window)
        .alias("earliest"),
    )


def _hour_from(time_col: str) -> Column:
    return F.array(time_col, add_hours(time_col, F.lit(1)))


def _hour_until(time_col: str) -> Column:
    return F.array(add_hours(time_col, F.lit(-1)), time_col)
