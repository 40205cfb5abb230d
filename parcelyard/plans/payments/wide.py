"""Two wide-format views of the latest ledger entries, with one signed amount column per payment type.

``payment_spread`` has one row per entry and a fixed schema. ``payment_wide`` has one row per waybill, and its export
adds a column for every type found in the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.delimited import SEMICOLON
from parcelyard.functions.times import truncate_time
from parcelyard.operators.reshape import (
    collect_categories,
    pivot_mean,
    sparse_pivot_columns,
)
from parcelyard.plans.payments.latest import ENTRY_COLUMNS, WAYBILL, get_latest_entries
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.csv import write_csv, write_csv_with_header
from parcelyard.sinks.table import Table
from parcelyard.sources.landing import read_export
from parcelyard.sources.warehouse import read_table

# Payment types in ``payment_spread``, in column order. The ledger uses both spellings of "commission".
PAYMENT_TYPES = (
    "booking",
    "booking_cancel",
    "booking_commission",
    "booking_commission_cancel",
    "cod_fee",
    "insurance_booking_cancel",
    "insurance_commission",
    "insurance_commission_cancel",
    "booking_adjustment",
    "booking_adjustment_penalty",
    "booking_cancel_penalty",
    "booking_comission",
    "booking_comission_adjustment",
    "booking_comission_cancel",
    "booking_comission_revert",
    "booking_revert",
    "cod_earning",
    "discount_booking_shipment_favourite",
    "insurance_comission",
    "insurance_comission_adjustment",
    "insurance_comission_cancel",
    "insurance_comission_revert",
    "stt_add_adjustment_saldo",
    "stt_deduct_adjustment_saldo",
    "top_up_manual",
    "top_up_shipment_favourite",
    "withdraw",
)

# Types that get a ``payment_wide`` column even if absent from the data: all except those spelled "commission".
EXPECTED_TYPES = tuple(
    sorted(name for name in PAYMENT_TYPES if "commission" not in name)
)


def signed_amount(other: Column) -> Column:
    """Return the amount for debits, the negated amount for credits, and ``other`` for any other activity."""
    activity = F.col("pg_trx_activity")
    amount = F.col("pg_trx_amount")
    return (
        F.when(activity == "debit", amount)
        .when(activity == "credit", -amount)
        .otherwise(other)
    )


def pivot_entries(entries: DataFrame) -> DataFrame:
    """Pivot each entry's signed amount into its type's column. Activities other than debit or credit count as 0."""
    return entries.withColumn("amount", signed_amount(other=F.lit(0))).select(
        WAYBILL,
        truncate_time("pg_trx_created_at", "second").alias("pg_trx_created_at"),
        *sparse_pivot_columns("pg_trx_type", "amount", PAYMENT_TYPES),
    )


def run_payment_spread(spark: SparkSession, source: str, target: str) -> None:
    """Pivot the stored latest entries to one column per payment type, and replace the target's rows by waybill."""
    Table(spark, target).replace_by_key(
        pivot_entries(Table(spark, source).read()), [WAYBILL]
    )


def run_payment_wide(
    spark: SparkSession, latest_export: str, export_dir: str
) -> DataFrame:
    """Pivot a CSV export of the latest entries to one row per waybill with mean signed amounts, and write it as CSV.

    All non-debit amounts are negated. The part files in ``<export_dir>/payment_wide`` list the observed types sorted by
    name, followed by the remaining expected types. The returned DataFrame includes only the expected types.
    """
    entries = read_export(spark, latest_export, ENTRY_COLUMNS, SEMICOLON).dropna(
        subset="pg_trx_amount"
    )
    entries = entries.withColumn("amount", signed_amount(other=-F.col("pg_trx_amount")))
    observed_types = collect_categories(entries, "pg_trx_type")
    types = [
        *observed_types,
        *(name for name in EXPECTED_TYPES if name not in observed_types),
    ]
    pivoted = materialize(
        pivot_mean(entries, WAYBILL, "pg_trx_type", "amount", types), "payment-wide"
    )
    write_csv_with_header(pivoted, export_dir, "payment_wide", [WAYBILL, *types])
    return pivoted.select(
        WAYBILL, *(F.col(str(types.index(name))).alias(name) for name in EXPECTED_TYPES)
    )


def payment_spread(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest ledger entries, each with its signed amount in one of 27 payment-type columns."""
    scratch_dir = new_scratch_folder(spark, "payment-spread")
    Table(spark, f"{scratch_dir}/latest").overwrite(
        get_latest_entries(read_table(spark, warehouse, "payment_ledger"))
    )
    run_payment_spread(spark, f"{scratch_dir}/latest", f"{scratch_dir}/spread")
    return Table(spark, f"{scratch_dir}/spread").read()


def payment_wide(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row per waybill with the mean signed amount of its latest entries for each expected payment type."""
    scratch_dir = new_scratch_folder(spark, "payment-wide")
    latest_export = write_csv(
        get_latest_entries(read_table(spark, warehouse, "payment_ledger")),
        scratch_dir,
        "latest",
    )
    return run_payment_wide(spark, latest_export, scratch_dir)
