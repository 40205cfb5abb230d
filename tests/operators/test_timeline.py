import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from parcelyard.operators.timeline import (
    HOT_KEY_ROWS_SETTING,
    SEGMENT_COLUMN,
    Timeline,
    as_of_join,
    busy_keys,
)
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def several_segments(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_skewed_rows(seed, num_rows):
    """Generate (key, time, id, value) rows where about half have key 0 and many share a timestamp."""
    rng = random.Random(seed)
    start = datetime(2021, 11, 1)
    return [
        (
            rng.choice([0, rng.randrange(8)]),
            start + timedelta(seconds=20 * rng.randrange(60)),
            row_id,
            rng.choice([None, None, None, row_id]),
        )
        for row_id in range(num_rows)
    ]


def test_only_keys_above_threshold_are_hot(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: "2"})
    df = spark.createDataFrame(
        [(key,) for key in [1, 1, 1, 2, 2, None, None, None]], "key int"
    )
    assert busy_keys(df, "key") == [1]
    assert sorted(busy_keys(df, "key", weight="key")) == [1, 2]


@pytest.mark.parametrize("busy", [(), (0, 3)])
def test_splitting_hot_keys_preserves_window_results(spark, busy):
    rows = generate_skewed_rows(1, 200)
    df = spark.createDataFrame(rows, "key int, time timestamp_ntz, id long, value long")
    timeline = Timeline.of(df, "key", ["time", "id"], busy)
    expected_lag = []
    expected_lead = []
    expected_totals = []
    expected_ffill = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        _, _, ids, values = zip(*group)
        expected_lag += zip(ids, [None, *ids])
        expected_lead += zip(ids, [*ids[1:], None])
        expected_totals += zip(ids, accumulate(ids))
        expected_ffill += zip(
            ids,
            accumulate(values, lambda last, value: last if value is None else value),
        )

    assert_rows_equal(
        timeline.previous("other", ["id"]).rows().select("id", "other.id"), expected_lag
    )
    assert_rows_equal(
        timeline.following("other", ["id"]).rows().select("id", "other.id"),
        expected_lead,
    )
    assert_rows_equal(
        timeline.running_total("total", F.col("id")).rows().select("id", "total"),
        expected_totals,
    )
    assert_rows_equal(
        timeline.last_known("known", F.col("value")).rows().select("id", "known"),
        expected_ffill,
    )


def test_hot_key_is_split_evenly_when_timestamps_are_identical(spark):
    df = spark.range(4000).withColumns({"key": F.lit(0), "time": F.lit(0)})
    segment_sizes_df = (
        Timeline.of(df, "key", ["time", "id"], [0]).busy.groupBy(SEGMENT_COLUMN).count()
    )
    assert max(size for _, size in segment_sizes_df.collect()) < 1000


@pytest.mark.parametrize("busy", [(), (0, 3, 99)])
def test_as_of_join_matches_brute_force(spark, busy):
    late_time = datetime(2021, 12, 1)
    events = generate_skewed_rows(2, 150)
    probes = [row[:3] for row in generate_skewed_rows(3, 150)]

    def find_latest_event(key, time):
        prior_events = [
            event for event in events if event[0] == key and event[1] <= time
        ]
        return max(prior_events)[1:] if prior_events else (None, None, None)

    unmatched = [(None, late_time, -1), (0, None, -2), (99, late_time, -3)]
    joined_df = as_of_join(
        spark.createDataFrame(
            probes + unmatched, "key int, asked timestamp_ntz, probe long"
        ),
        spark.createDataFrame(
            [*events, (None, late_time, -1, 0), (0, None, -2, 0)],
            "key int, time timestamp_ntz, id long, value long",
        ),
        "key",
        "asked",
        "time",
        "id",
        busy,
    )
    expected = [(*probe, *find_latest_event(*probe[:2])) for probe in probes] + [
        (*row, None, None, None) for row in unmatched
    ]
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("busy", [(), (0,)])
@pytest.mark.parametrize("distinct", [False, True])
def test_as_of_join_deduplicates_only_when_distinct_is_set(spark, busy, distinct):
    expected = [
        (0, 5, "a", 5, 2),
        (0, 5, "b", 5, 2),
        (0, 5, None, 5, 2),
        (0, 4, "a", None, None),
        (1, 5, "a", None, None),
        (0, None, "a", None, None),
        (None, 5, "a", None, None),
    ]
    probes_df = spark.createDataFrame(
        [row[:3] for row in expected] * 3, "key int, asked int, label string"
    )
    events_df = spark.createDataFrame(
        [(0, 5, 1), (0, 5, 2), (0, 5, None), (0, 6, 3)] * 2,
        "key int, time int, id long",
    )
    joined_df = as_of_join(
        probes_df, events_df, "key", "asked", "time", "id", busy, distinct
    )
    assert_rows_equal(joined_df, expected if distinct else expected * 3)
