"""Transit time percentiles, and two linear models that score a parcel at booking time.

Features are hashed, so cities and products unseen in training need no special handling. Models are saved as
Spark ML pipelines. Training requires a new output folder, so a model that is in use is never overwritten.
Each model caps quoted and planned day counts at its ``max_days``.
"""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.times import start_of_day
from parcelyard.plans.forecasts.features import (
    CATEGORICAL_FEATURES,
    DAY_COUNT_FEATURES,
    NUMERIC_FEATURES,
    build_parcel_features,
    transit_hours,
)
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

# Models are trained on deliveries before this date and evaluated on bookings on or after it.
TRAINING_CUTOFF = date(2021, 11, 1)

# Longer quotes are usually typos, and a single such outlier would distort a linear model.
MAX_DAYS = 30

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# A percentile's rank error is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 2000
_HASHED_FEATURES = 1 << 13


def run_late_risk_training(
    spark: SparkSession,
    warehouse: str,
    model: str,
    cutoff: date,
    max_days: int = MAX_DAYS,
) -> None:
    """Train and save a classifier for parcels arriving later than quoted, using deliveries before the cutoff."""
    estimator = LogisticRegression(family="binomial", standardization=False, tol=1e-4)
    training_data = _load_training_data(spark, warehouse, cutoff, "is_late")
    _train(
        training_data, estimator, max_days, prior_strength=8, uninformed="0.5D"
    ).save(model)


def run_transit_time_training(
    spark: SparkSession,
    warehouse: str,
    model: str,
    cutoff: date,
    max_days: int = MAX_DAYS,
) -> None:
    """Train and save a regression model for transit hours, using deliveries before the cutoff."""
    estimator = LinearRegression(solver="l-bfgs", standardization=False, tol=1e-4)
    training_data = _load_training_data(spark, warehouse, cutoff, "actual_hours")
    _train(
        training_data, estimator, max_days, prior_strength=400, uninformed="24 * quote"
    ).save(model)


def predict_deliveries(
    spark: SparkSession, warehouse: str, model: str, since: date
) -> DataFrame:
    """Return parcels booked on or after ``since`` with the saved model's ``estimate`` and their outcomes, if known."""
    parcels = build_parcel_features(
        spark, warehouse, F.col("stt_booked_at") >= start_of_day(since)
    )
    scored = PipelineModel.load(model).transform(parcels)
    if "probability" in scored.columns:
        estimate = vector_to_array(F.col("probability"))[1]
    else:
        estimate = F.greatest("prediction", F.lit(0.0))
    return scored.select(
        "stt_id", estimate.alias("estimate"), "is_late", "actual_hours"
    )


def run_parcel_scoring(
    spark: SparkSession, warehouse: str, model: str, target: str, since: date
) -> None:
    """Score parcels booked on or after ``since`` with a saved model and upsert the estimates into ``target``."""
    scores = predict_deliveries(spark, warehouse, model, since).select(
        "stt_id", "estimate"
    )
    Table(spark, target).replace_by_key(scores, ["stt_id"])


def late_risk_model(
    spark: SparkSession, warehouse: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the late-delivery probability and actual outcome for each parcel booked since the cutoff."""
    model = new_scratch_folder(spark, "late-risk-model")
    run_late_risk_training(spark, warehouse, model, cutoff)
    return predict_deliveries(spark, warehouse, model, cutoff).select(
        "stt_id", F.col("estimate").alias("late_risk"), "is_late"
    )


def transit_time_model(
    spark: SparkSession, warehouse: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual transit hours for each parcel booked since the cutoff."""
    model = new_scratch_folder(spark, "transit-time-model")
    run_transit_time_training(spark, warehouse, model, cutoff)
    scored = predict_deliveries(spark, warehouse, model, cutoff)
    return scored.select(
        "stt_id", F.col("estimate").alias("predicted_hours"), "actual_hours"
    )


def transit_percentiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate median and tail transit hours per origin and product, using mergeable sketches of bounded size."""
    delivered = (
        read_table(spark, warehouse, "parcels")
        .withColumn("hours", transit_hours())
        .dropna(subset="hours")
    )
    hours = F.percentile_approx(
        "hours", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        deduplicate_parcels(delivered, "origin", "product", "hours")
        .groupBy("origin", "product")
        .agg(
            F.count("*").alias("parcels"),
            *(hours[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def _load_training_data(
    spark: SparkSession, warehouse: str, cutoff: date, label_column: str
) -> DataFrame:
    """Return features for parcels whose ``label_column`` was known at the cutoff, with that column as ``label``."""
    before_cutoff = (F.col("stt_booked_at") < start_of_day(cutoff)) & (
        F.col("stt_pod_date") < start_of_day(cutoff)
    )
    labeled = build_parcel_features(spark, warehouse, before_cutoff).dropna(
        subset=label_column
    )
    return labeled.select(
        F.col(label_column).cast("double").alias("label"),
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
    )


def _train(
    training_data: DataFrame,
    estimator: Estimator,
    max_days: int,
    prior_strength: float,
    uninformed: str,
) -> PipelineModel:
    """Fit a pipeline with a ridge penalty inversely proportional to the number of training rows.

    With no training data, the model falls back to the SQL expression ``uninformed``.
    """
    training_data = materialize(training_data, "training")
    row_count = training_data.count()
    capped_sql = ", ".join(
        f"least({name}, {max_days}) AS {name}" for name in DAY_COUNT_FEATURES
    )
    cap_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(DAY_COUNT_FEATURES)}), {capped_sql} FROM __THIS__"
    )
    if not row_count:
        return PipelineModel(
            [
                cap_stage,
                SQLTransformer(
                    statement=f"SELECT *, {uninformed} AS prediction FROM __THIS__"
                ),
            ]
        )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    return Pipeline(
        stages=[cap_stage, hasher, estimator.setRegParam(prior_strength / row_count)]
    ).fit(training_data)
