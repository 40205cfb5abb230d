"""Payment ledger totals and audits. Loads contain exact duplicates, so entries are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import cast_money
from parcelyard.functions.statuses import CANCELLED
from parcelyard.functions.times import calendar_day
from parcelyard.operators.joins import aggregate_by_keys
from parcelyard.operators.timeline import as_of_join, busy_keys
from parcelyard.plans.payments.latest import WAYBILL
from parcelyard.plans.payments.wide import signed_amount
from parcelyard.plans.scans.journeys import get_parcel_scans
from parcelyard.scratch import materialize
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

BOOKING_CHARGE_TYPES = ("booking", "booking_revert")
REFUND_TYPE = "booking_cancel"


def payment_daily_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute debit, credit, net and running net totals per payment type and day for the financial close."""
    entries = (
        read_table(spark, warehouse, "payment_ledger")
        .filter(F.col("pg_trx_created_at").isNotNull())
        .withColumn("day", calendar_day("pg_trx_created_at"))
        .select("pg_trx_id", "pg_trx_type", "day", "pg_trx_activity", "pg_trx_amount")
        .distinct()
    )
    is_debit, is_credit = (
        F.col("pg_trx_activity").eqNullSafe(activity)
        for activity in ("debit", "credit")
    )
    daily_totals = entries.groupBy("pg_trx_type", "day").agg(
        F.count("*").alias("entries"),
        F.count_if(~is_debit & ~is_credit).alias("unsigned_entries"),
        cast_money(_or_zero(F.sum(F.when(is_debit, F.col("pg_trx_amount"))))).alias(
            "debit"
        ),
        cast_money(_or_zero(F.sum(F.when(is_credit, F.col("pg_trx_amount"))))).alias(
            "credit"
        ),
    )
    net_totals = daily_totals.withColumn(
        "net", cast_money(F.col("debit") - F.col("credit"))
    )
    return net_totals.withColumn(
        "running_net",
        F.sum("net").over(Window.partitionBy("pg_trx_type").orderBy("day")),
    )


def payment_booking_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return waybills whose billed amount differs from their ledger booking charges, or where either is missing."""
    parcels = deduplicate_parcels(
        read_table(spark, warehouse, "parcels"), "stt_no", "stt_total_amount"
    )
    entries = _signed_entries(
        read_table(spark, warehouse, "payment_ledger"), BOOKING_CHARGE_TYPES
    )
    charges = entries.select("stt_no", F.col("amount").alias("charged"))
    billed = F.col("billed")
    charged = F.col("charged")
    issue = (
        F.when(charged.isNull(), "not_charged")
        .when(billed.isNull(), "no_parcel")
        .otherwise("amount_differs")
    )
    return (
        parcels.select("stt_no", _or_zero(F.col("stt_total_amount")).alias("billed"))
        .unionByName(charges, allowMissingColumns=True)
        .filter(F.col("stt_no").isNotNull())
        .groupBy("stt_no")
        .agg(
            cast_money(F.sum(billed)).alias("billed"),
            cast_money(F.sum(charged)).alias("charged"),
        )
        .filter(~billed.eqNullSafe(charged))
        .select("stt_no", issue.alias("issue"), billed, charged)
        .withColumn("difference", cast_money(_or_zero(charged) - _or_zero(billed)))
    )


def cancel_refund_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return waybills whose parcels are all cancelled but whose booking charges and refunds do not net to zero."""
    parcels = read_table(spark, warehouse, "parcels")
    is_cancelled = F.coalesce(F.col("last_status").isin(*CANCELLED), F.lit(False))
    cancelled = (
        parcels.groupBy("stt_no")
        .agg(F.bool_and(is_cancelled).alias("is_cancelled"))
        .filter("is_cancelled")
    )
    is_refund = F.col("pg_trx_type") == REFUND_TYPE
    amount = F.col("amount")
    balances = (
        _signed_entries(
            read_table(spark, warehouse, "payment_ledger"),
            [*BOOKING_CHARGE_TYPES, REFUND_TYPE],
        )
        .groupBy("stt_no")
        .agg(
            cast_money(_or_zero(F.sum(F.when(~is_refund, amount)))).alias("charged"),
            cast_money(_or_zero(F.sum(F.when(is_refund, -amount)))).alias("refunded"),
            cast_money(F.sum(amount)).alias("owed_to_customer"),
        )
    )
    return balances.filter(F.col("owed_to_customer") != 0).join(
        cancelled, "stt_no", "left_semi"
    )


def payment_status_as_of(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join each ledger entry to its parcel's status and hub as of the entry time, to audit fees and penalties."""
    ledger = read_table(spark, warehouse, "payment_ledger")
    staged = read_table(spark, warehouse, "piece_scans")
    waybills = aggregate_by_keys(
        read_table(spark, warehouse, "parcels"), ["stt_id", "stt_no"]
    )
    skewed, placeholders = _find_skewed_waybills(ledger, staged, waybills)
    entries = ledger.select("pg_trx_id", WAYBILL, "pg_trx_type", "pg_trx_created_at")
    entries = entries.withColumn(
        "stt_no", F.when(~F.col(WAYBILL).isin(placeholders), F.col(WAYBILL))
    )
    scans = _scans_until_last_entry(get_parcel_scans(staged), waybills, entries)
    if skewed:
        # Skewed and non-skewed keys are joined separately; materialize to avoid shuffling the full history twice.
        scans = materialize(scans, "waybill-scans")
    joined = as_of_join(
        entries,
        scans,
        "stt_no",
        "pg_trx_created_at",
        "scanned_at",
        "history_id",
        skewed,
        distinct=True,
    )
    return joined.drop("stt_no", "pg_trx_created_at")


def _scans_until_last_entry(
    scans: DataFrame, waybills: DataFrame, entries: DataFrame
) -> DataFrame:
    """Key scans by ``stt_no`` and drop those after the waybill's last ledger entry, since they can never match."""
    last_entries = aggregate_by_keys(
        entries, ["stt_no"], F.max("pg_trx_created_at").alias("last_entry_at")
    )
    scans_with_cutoff = scans.join(waybills.join(last_entries, "stt_no"), "stt_id")
    return scans_with_cutoff.filter(F.col("scanned_at") <= F.col("last_entry_at")).drop(
        "stt_id", "last_entry_at"
    )


def _find_skewed_waybills(
    ledger: DataFrame, staged: DataFrame, waybills: DataFrame
) -> tuple[list[str], list[str]]:
    """Find waybills with skewed entry or scan counts, split into real waybills and placeholders that need no lookup."""
    scan_counts = (
        staged.groupBy("stt_id")
        .count()
        .join(waybills, "stt_id")
        .select("stt_no", "count")
    )
    skewed = busy_keys(
        scan_counts.union(ledger.select(WAYBILL, F.lit(1))), "stt_no", weight="count"
    )
    matched = {
        key
        for (key,) in waybills.filter(F.col("stt_no").isin(skewed))
        .select("stt_no")
        .distinct()
        .collect()
    }
    return sorted(matched), sorted(set(skewed) - matched)


def _signed_entries(ledger: DataFrame, payment_types: Sequence[str]) -> DataFrame:
    """Return deduplicated entries of the given types with ``stt_no`` and a signed ``amount`` that defaults to 0."""
    amount = _or_zero(signed_amount(other=F.lit(0))).alias("amount")
    entries = ledger.filter(F.col("pg_trx_type").isin(*payment_types))
    return entries.select(
        "pg_trx_id", "pg_trx_type", F.col(WAYBILL).alias("stt_no"), amount
    ).distinct()


def _or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0))
