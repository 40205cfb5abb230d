"""Test sketches against exact counts and evaluate models on held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelyard.plans import forecasts, retrieval, scans
from parcelyard.plans.forecasts.bookings import forecast_week
from parcelyard.plans.forecasts.sql import DAILY_BOOKINGS, PARCEL_OUTCOMES
from parcelyard.plans.retrieval.encoders import Encoder
from parcelyard.plans.retrieval.sql import POOLED_PASSAGE_SEARCH, RANKED_PASSAGES
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import table_path
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    write_warehouse,
)

CUTOFF = datetime(2021, 11, 1)


@pytest.fixture(params=["warehouse", "awkward_warehouse"])
def any_warehouse(request):
    return request.getfixturevalue(request.param)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_table_rows(warehouse, table_name):
    return pq.read_table(table_path(warehouse, table_name)).to_pylist()


def compute_win_rate(differences):
    return (np.sign(differences).mean() + 1) / 2


def test_late_parcels_get_higher_risk_scores(spark, warehouse):
    scored = table(forecasts.late_risk_model(spark, warehouse)).dropna()
    is_late = scored.is_late.astype(bool)
    assert (
        compute_win_rate(
            np.subtract.outer(
                scored.late_risk[is_late].values, scored.late_risk[~is_late].values
            )
        )
        >= 0.65
    )


def test_transit_time_model_beats_training_median_baseline(spark, warehouse):
    outcomes = run_sql(warehouse, PARCEL_OUTCOMES).to_pandas()
    median = outcomes[outcomes.stt_pod_date < CUTOFF].hours.median()
    scored = table(forecasts.transit_time_model(spark, warehouse)).dropna()
    mae = (scored.predicted_hours - scored.actual_hours).abs().mean()
    assert mae <= 0.8 * (median - scored.actual_hours).abs().mean()


def test_saved_model_has_no_post_cutoff_data_leakage(spark, warehouse, tmp_path):
    def mask_future_outcome(parcel):
        delivered_before_cutoff = (
            parcel["stt_pod_date"] is not None and parcel["stt_pod_date"] < CUTOFF
        )
        return (
            parcel
            if delivered_before_cutoff
            else {
                **parcel,
                "stt_pod_date": None,
                "last_status": None,
                "stt_updated_at": None,
            }
        )

    masked_warehouse = write_warehouse(
        tmp_path / "blind",
        parcels=map(mask_future_outcome, read_table_rows(warehouse, "parcels")),
    )
    full_warehouse = write_warehouse(
        tmp_path / "seeing", parcels=read_table_rows(warehouse, "parcels")
    )
    scores = []
    for source in (masked_warehouse, full_warehouse):
        forecasts.run_late_risk_training(
            spark, source, f"{source}/model", CUTOFF.date()
        )
        forecasts.run_parcel_scoring(
            spark, source, f"{source}/model", f"{source}/scores", CUTOFF.date()
        )
        scores.append(
            table(Table(spark, f"{source}/scores").read())
            .sort_values("stt_id")
            .estimate.values
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_models_fall_back_to_quote_without_training_data(spark, tmp_path):
    warehouse = write_warehouse(
        tmp_path, parcels=[{"stt_id": 1, "stt_booked_at": CUTOFF, "quoted_days": 2}]
    )
    assert_rows_equal(forecasts.late_risk_model(spark, warehouse), [(1, 0.5, None)])
    assert_rows_equal(forecasts.transit_time_model(spark, warehouse), [(1, 48.0, None)])


def test_booking_forecast_beats_seasonal_naive_baseline(spark, warehouse):
    daily_counts = {
        (origin, day): count
        for origin, day, count in collect_sorted_rows(
            run_sql(warehouse, DAILY_BOOKINGS)
        )
    }
    rows = collect_sorted_rows(forecasts.booking_forecast(spark, warehouse))
    error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    assert error < sum(
        abs(daily_counts.get((origin, day - timedelta(7)), 0) - actual)
        for origin, day, _, actual in rows
    )


@pytest.mark.parametrize(
    "level",
    [lambda week: 1 + 0.2 * week, lambda week: 1.1**week, lambda week: 2 - 0.1 * week],
)
def test_booking_forecast_follows_trend_at_high_volume(spark, level):
    start = date(2021, 11, 9)
    seasonality = [1.2, 1, 1, 1, 0.9, 0.7, 0.4]
    bookings = {
        start + timedelta(day - 42): int(1e5 * level(day / 7) * seasonality[day % 7])
        for day in range(49)
    }
    baseline_error = sum(
        abs(count - bookings[day - timedelta(7)])
        for day, count in bookings.items()
        if day >= start
    )
    bookings[start - timedelta(3)] *= 2
    del bookings[start - timedelta(9)]
    daily_df = spark.createDataFrame(
        [("AAA", *item) for item in bookings.items()], ["origin", "day", "bookings"]
    )
    error = sum(
        abs(forecast - bookings[day])
        for _, day, forecast in collect_sorted_rows(forecast_week(daily_df, start))
    )
    assert error < 0.5 * baseline_error


def test_saturated_parcel_sketches_are_accurate_and_ignore_duplicates(spark, tmp_path):
    scans_df = spark.range(90_000).select(
        F.col("id").alias("stt_id"),
        F.when(F.col("id") % 3 == 0, "small")
        .otherwise("main")
        .alias("history_location"),
        F.lit("2021-11-03 10:00:00").alias("history_created_at"),
    )
    estimates = []
    for name, input_df in {
        "once": scans_df,
        "repeated": scans_df.union(scans_df.where("stt_id < 50000")).repartition(5),
    }.items():
        input_df.write.parquet(table_path(f"{tmp_path}/{name}", "piece_scans"))
        totals = scans.hub_distinct_parcels(spark, f"{tmp_path}/{name}").where(
            "week_start IS NULL"
        )
        estimates.append(dict(collect_sorted_rows(totals.select("hub", "parcels"))))
    assert estimates[0] == estimates[1]
    assert estimates[0] == pytest.approx(
        {"small": 30_000, "main": 60_000, None: 90_000}, rel=0.05
    )


def test_reranker_ranks_passages_better_than_base_model(spark, warehouse):
    base_query = f"SELECT question_id, passage_no, score FROM {RANKED_PASSAGES} WHERE model = 'base'"
    scored = (
        table(retrieval.passage_reranker(spark, warehouse))
        .merge(run_sql(warehouse, base_query).to_pandas())
        .dropna()
    )
    is_gold = scored.is_gold.astype(bool)
    pairs = scored[is_gold].merge(scored[~is_gold], on="question_id")
    assert compute_win_rate(
        pairs.gold_probability_x - pairs.gold_probability_y
    ) > compute_win_rate(pairs.score_x - pairs.score_y)


def test_supports_custom_encoders_and_prefixes(spark, tmp_path):
    def load_model():
        return lambda texts: np.array([[len(text), text.count("x")] for text in texts])

    passages = [{"text": "x" * 50_000, "is_gold": True}, {"text": None}, {"text": "yy"}]
    question = {
        "question_id": 1,
        "sub_questions": [{"entities": ["x", None, "x"]}],
        "contexts": passages,
    }
    warehouse = write_warehouse(tmp_path / "warehouse", qa_samples=[question])
    encoder = Encoder(
        "lengths",
        load_model,
        query_prefix="q:",
        passage_prefix="body:",
        texts_per_call=2,
    )
    retrieval.run_passage_embedding(spark, warehouse, f"{tmp_path}/vectors", [encoder])
    vectors = Table(spark, f"{tmp_path}/vectors").read().select("passage_no", "vector")
    assert_rows_equal(
        vectors, [(0, [5.0, 2.0]), (1, [50_005.0, 50_000.0]), (3, [7.0, 0.0])]
    )

    metrics = retrieval.retrieval_eval_from_text(
        spark, warehouse, encoder, Encoder("letters"), k=1
    )
    assert_rows_equal(
        metrics.select("model", "mean_recall", "chosen"),
        [("lengths", 0.0, False), ("letters", 1.0, True)],
    )
