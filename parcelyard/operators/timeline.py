"""Lag, lead, running totals and as-of joins over each key's ordered rows, with skew handling.

A window partitioned by key sends all of a key's rows to one task. ``Timeline`` isolates the hot keys, range-partitions
them into evenly sized segments, aggregates each segment to one row, and runs the per-key window on those rows only.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelyard.scratch import materialize

SEGMENT_COLUMN = "_segment"

HOT_KEY_ROWS_SETTING = "spark.parcelyard.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Only the largest keys are split. Any other key has under 0.1% of the rows and uses a regular window.
MAX_HOT_KEYS = 1000

_WindowFunction = Callable[[Column, WindowSpec], Column]


def busy_keys(rows: DataFrame, key: str, weight: str | None = None) -> list:
    """Return the hot keys: those with too many rows for one window task. ``weight`` names a row-count column."""
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sizes = (
        rows.dropna(subset=key)
        .groupBy(key)
        .agg((F.sum(weight) if weight else F.count("*")).alias("size"))
    )
    hot_keys = (
        sizes.filter(F.col("size") > threshold)
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_keys.collect()]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create one with ``of``, chain its methods, and call ``rows`` for the result."""

    key: str
    order: Sequence[str]
    quiet: DataFrame
    busy: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, order: Sequence[str], busy: Sequence = ()
    ) -> Self:
        """Create a timeline. ``key`` must not be null.

        ``busy`` lists the hot keys to split; it affects the query plan but never the result.
        """
        regular_rows = rows.withColumn(SEGMENT_COLUMN, F.lit(0))
        if not busy:
            return cls(key, order, regular_rows, None)
        is_hot = F.col(key).isin(*busy)
        segments = (
            rows.filter(is_hot)
            .repartitionByRange(key, *order)
            .withColumn(SEGMENT_COLUMN, F.spark_partition_id())
        )
        return cls(
            key, order, regular_rows.filter(~is_hot), materialize(segments, "busy-keys")
        )

    def rows(self) -> DataFrame:
        return (
            self.quiet if self.busy is None else self.quiet.unionByName(self.busy)
        ).drop(SEGMENT_COLUMN)

    def previous(self, name: str, columns: Sequence[str]) -> Self:
        """Add the struct ``name`` with ``columns`` from the previous row; null on a key's first row."""
        value = F.struct(*columns)
        return self._carry(
            name, value, F.max_by(value, F.struct(*self.order)), _lag, _lag, F.coalesce
        )

    def following(self, name: str, columns: Sequence[str]) -> Self:
        """Add the struct ``name`` with ``columns`` from the next row; null on a key's last row."""
        value = F.struct(*columns)
        return self._carry(
            name,
            value,
            F.min_by(value, F.struct(*self.order)),
            _lead,
            _lead,
            F.coalesce,
        )

    def last_known(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` up to and including each row (forward fill)."""
        last = F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))
        return self._carry(
            name,
            value,
            last,
            _running_aggregate(_last_non_null, 0),
            _running_aggregate(_last_non_null, -1),
            F.coalesce,
        )

    def running_total(self, name: str, value: Column) -> Self:
        """Add the sum of a non-null ``value`` up to and including each row."""
        return self._carry(
            name,
            value,
            F.sum(value),
            _running_aggregate(F.sum, 0),
            _running_aggregate(F.sum, -1),
            _add_carry,
        )

    def collapse_runs(
        self, run_number: str, labels: Sequence[str], *aggregates: Column
    ) -> Self:
        """Aggregate each run of consecutive rows sharing ``run_number`` and ``labels`` into one row."""

        def aggregate_runs(df: DataFrame) -> DataFrame:
            return df.groupBy(self.key, run_number, *labels).agg(
                *aggregates, F.min(SEGMENT_COLUMN).alias(SEGMENT_COLUMN)
            )

        hot_rows = (
            None
            if self.busy is None
            else materialize(aggregate_runs(self.busy), "busy-keys")
        )
        return replace(
            self, order=[run_number], quiet=aggregate_runs(self.quiet), busy=hot_rows
        )

    def _carry(
        self,
        name: str,
        value: Column,
        segment_summary: Column,
        within_segment: _WindowFunction,
        across_segments: _WindowFunction,
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        def apply_window(df: DataFrame, *keys: str) -> DataFrame:
            return df.withColumn(
                name,
                within_segment(value, Window.partitionBy(*keys).orderBy(*self.order)),
            )

        regular_rows = apply_window(self.quiet, self.key)
        if self.busy is None:
            return replace(self, quiet=regular_rows)
        summaries = self.busy.groupBy(self.key, SEGMENT_COLUMN).agg(
            segment_summary.alias("_carried")
        )
        carried = across_segments(
            F.col("_carried"), Window.partitionBy(self.key).orderBy(SEGMENT_COLUMN)
        )
        hot_rows = (
            apply_window(self.busy, self.key, SEGMENT_COLUMN)
            .join(
                summaries.withColumn("_carried", carried),
                [self.key, SEGMENT_COLUMN],
                "left",
            )
            .withColumn(name, combine(F.col(name), F.col("_carried")))
            .drop("_carried")
        )
        return replace(self, quiet=regular_rows, busy=hot_rows)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    event_id: str,
    busy: Sequence = (),
    distinct: bool = False,
) -> DataFrame:
    """Join each row to its key's latest event at or before ``row_time``, with nulls if there is none.

    Rows and events are unioned into one timeline, so the cost scales with their sum rather than their product. Ties on
    event time go to the greatest integer ``event_id``. With ``distinct``, rows are deduplicated. The timeline already
    co-locates duplicates, so this avoids the shuffle of a ``distinct`` before the join.
    """
    has_join_keys = F.col(key).isNotNull() & F.col(row_time).isNotNull()
    left_rows = rows.filter(has_join_keys)
    unmatched = rows.filter(~has_join_keys)
    if distinct and busy:
        # Identical rows cannot be split across segments, so deduplicate the hot keys' rows first.
        is_hot = F.col(key).isin(*busy)
        left_rows = left_rows.filter(~is_hot).union(left_rows.filter(is_hot).distinct())
    event_rows = events.dropna(subset=[key, event_time]).select(
        key,
        F.col(event_time).alias(row_time),
        F.lit(False).alias("_is_row"),
        F.col(event_id).alias("_event_id"),
        F.struct(*(name for name in events.columns if name != key)).alias("_event"),
    )
    merged = left_rows.withColumn("_is_row", F.lit(True)).unionByName(
        event_rows, allowMissingColumns=True
    )

    # Rows sort after events with the same timestamp. Sorting by value too lets tied rows be split across segments.
    value_columns = [name for name in rows.columns if name not in (key, row_time)]
    timeline = Timeline.of(
        merged, key, [row_time, "_is_row", "_event_id", *value_columns], busy
    )
    timeline = timeline.last_known("_match", F.col("_event"))
    if distinct:
        timeline = replace(
            timeline, quiet=_deduplicate_ties(timeline.quiet, key, timeline.order)
        )
        unmatched = unmatched.distinct()
    matched = timeline.rows().filter("_is_row").select(*rows.columns, "_match.*")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _deduplicate_ties(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order)
    is_first = F.row_number().over(window) == F.rank().over(window)
    return rows.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _lag(value: Column, window: WindowSpec) -> Column:
    return F.lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return F.lead(value).over(window)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def _running_aggregate(
    aggregate: Callable[[Column], Column], frame_end: int
) -> _WindowFunction:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
