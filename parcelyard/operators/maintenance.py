"""Upserts, updates and deletes, expressed as transformations from a table's current rows to its new rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import all_of, any_of
from parcelyard.operators.joins import (
    join_lookup,
    aggregate_by_keys,
    semi_join,
    anti_join,
)


def drop_replaced_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_column: str | None = None,
) -> DataFrame:
    """Return the rows of ``target`` that ``batch`` does not replace.

    A row is dropped if its key is in the batch. Null keys never match, so those rows would be duplicated on every
    rerun. To make reruns idempotent, pass the ``batch_column`` that identifies each batch: a batch then also replaces
    the null-key rows written by an earlier attempt at the same batch.
    """
    if batch_column is None:
        return target.join(
            aggregate_by_keys(batch, keys), list(keys), "left_anti"
        ).select(*target.columns)
    scope = _null_key_scope(keys, batch_column)
    return anti_join(
        target.withColumn("_scope", scope), batch.select(*keys, scope.alias("_scope"))
    ).drop("_scope")


def replace_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_column: str | None = None,
) -> DataFrame:
    """Delete the target rows whose key is in the batch, then insert the whole batch. Keys need not be unique."""
    return drop_replaced_rows(target, batch, keys, batch_column).unionByName(batch)


def collapse_batches(
    batches: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Collapse ``batches`` into one batch equivalent to applying each in order with ``replace_by_key``.

    Keeps each key's rows from its latest batch, plus all rows with a null key. This lets a job catch up on several
    nightly batches with a single table update.
    """
    scope = _null_key_scope(keys, batch_column).alias("_scope")
    latest_per_key = batches.groupBy(*keys, scope).agg(
        F.max(batch_column).alias(batch_column)
    )
    return semi_join(batches, latest_per_key.drop("_scope"), are_distinct=True)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching target rows with the source's non-key columns, including null values.

    If several source rows share a key, each column's maximum is used, so the row count never changes.
    """
    columns = [name for name in source.columns if name not in keys]
    updates = aggregate_by_keys(
        source,
        keys,
        F.struct(*(F.max(name).alias(name) for name in columns)).alias("_update"),
    )
    update = F.col("_update")
    assignments = {
        name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
        for name in columns
    }
    return (
        join_lookup(target, updates, {key: key for key in keys})
        .withColumns(assignments)
        .drop("_update")
    )


def delete_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Drop the target rows that meet ``condition`` and whose key occurs in ``source``."""
    delete_keys = aggregate_by_keys(source, keys).toDF(
        *(f"_doomed_{key}" for key in keys)
    )
    keys_match = all_of(F.col(key) == F.col(f"_doomed_{key}") for key in keys)
    return target.join(delete_keys, keys_match & condition, "left_anti")


def _null_key_scope(keys: Sequence[str], batch_column: str) -> Column:
    return F.when(any_of(F.col(key).isNull() for key in keys), F.col(batch_column))
