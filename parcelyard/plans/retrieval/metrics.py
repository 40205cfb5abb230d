"""Per-question and overall ranking metrics, and pairwise model comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.plans.retrieval.ranking import (
    BASE,
    CHALLENGER,
    TOP_K,
    query_entities,
    rank_passages,
    target_passage_flags,
)
from parcelyard.sources.warehouse import read_table

# A mean recall gain above this threshold selects the challenger even if its score separation is worse.
RECALL_GAIN_THRESHOLD = 0.05

# Round gains to this many decimals before comparing, so floating-point summation order cannot change the outcome.
GAIN_DECIMALS = 9


def compute_question_metrics(
    ranked_df: DataFrame, k: int, *extra_aggs: Column
) -> DataFrame:
    """Compute recall at ``k``, gold-distractor score separation and any ``extra_aggs`` per question and model."""
    is_gold = F.col("is_gold")
    rank = F.col("passage_rank")
    score = F.col("score")
    metrics_df = (
        ranked_df.filter(rank.isNotNull())
        .groupBy("question_id", "model")
        .agg(
            F.count_if(is_gold).alias("gold"),
            F.count_if(~is_gold).alias("distractors"),
            F.avg(F.when(is_gold, score)).alias("gold_mean"),
            F.avg(F.when(~is_gold, score)).alias("distractor_mean"),
            (F.avg(F.when(is_gold, score)) - F.avg(F.when(~is_gold, score))).alias(
                "separation"
            ),
            F.count_if(is_gold & (rank <= k)).alias("hits"),
            *extra_aggs,
        )
    )
    return metrics_df.withColumn("recall", F.try_divide("hits", "gold"))


def compare_models(
    questions_df: DataFrame, base: str, challenger: str, k: int = TOP_K
) -> DataFrame:
    """Return one row with both models' mean recall and separation, the challenger's gains, and the chosen model.

    Only questions with a query and both gold and distractor passages are included.
    """
    ranked_df = rank_passages(
        questions_df.filter(F.size(query_entities()) > 0), [base, challenger]
    )
    metrics_df = compute_question_metrics(ranked_df, k).filter(
        F.col("separation").isNotNull()
    )
    aggs = [F.count(_metric_for_model(base, "question_id")).alias("questions")]
    for metric in ("recall", "separation"):
        base_mean = F.avg(_metric_for_model(base, metric))
        challenger_mean = F.avg(_metric_for_model(challenger, metric))
        gain = F.round(challenger_mean - base_mean, GAIN_DECIMALS)
        aggs += [
            base_mean.alias(f"base_{metric}"),
            challenger_mean.alias(f"challenger_{metric}"),
            gain.alias(f"{metric}_gain"),
        ]
    recall_gain = F.col("recall_gain")
    challenger_wins = (recall_gain > RECALL_GAIN_THRESHOLD) | (
        (recall_gain > 0) & (F.col("separation_gain") > 0)
    )
    return metrics_df.agg(*aggs).withColumn(
        "choice", F.when(challenger_wins, challenger).otherwise(base)
    )


def question_metrics(spark: SparkSession, warehouse: str, k: int = TOP_K) -> DataFrame:
    """Return recall at ``k`` and gold-distractor score separation per question and model."""
    return compute_question_metrics(
        rank_passages(read_table(spark, warehouse, "qa_samples")), k
    )


def retrieval_model_choice(
    spark: SparkSession,
    warehouse: str,
    base: str = BASE,
    challenger: str = CHALLENGER,
    k: int = TOP_K,
) -> DataFrame:
    """Compare two models across all questions by recall at ``k`` and score separation, and recommend one."""
    return compare_models(
        read_table(spark, warehouse, "qa_samples"), base, challenger, k
    )


def retrieval_model_vote(
    spark: SparkSession,
    warehouse: str,
    base: str = BASE,
    challenger: str = CHALLENGER,
    k: int = TOP_K,
) -> DataFrame:
    """Pick a winner per question. The challenger must improve at least two of target rank, separation and recall."""
    ranked_df = rank_passages(
        read_table(spark, warehouse, "qa_samples"),
        [base, challenger],
        is_target=target_passage_flags(),
    )
    target_rank = F.min(F.when(F.col("is_target"), F.col("passage_rank"))).alias(
        "target_rank"
    )

    def compute_gain(metric: str) -> Column:
        return F.max(_metric_for_model(challenger, metric)) - F.max(
            _metric_for_model(base, metric)
        )

    gains_df = (
        compute_question_metrics(ranked_df, k, target_rank)
        .filter(F.col("separation").isNotNull())
        .groupBy("question_id")
        .agg(
            (-compute_gain("target_rank")).alias("rank_gain"),
            compute_gain("separation").alias("separation_gain"),
            compute_gain("hits").cast("int").alias("hit_gain"),
        )
    )
    gain_cols = [
        F.col("rank_gain"),
        F.round("separation_gain", GAIN_DECIMALS),
        F.col("hit_gain"),
    ]
    votes_df = gains_df.withColumn(
        "votes", sum(F.when(gain > 0, 1).otherwise(0) for gain in gain_cols)
    )
    return votes_df.withColumn(
        "winner", F.when(F.col("votes") >= 2, challenger).otherwise(base)
    )


def recall_curve(spark: SparkSession, warehouse: str, max_k: int = 10) -> DataFrame:
    """Return each model's mean recall and hit rate at every cutoff up to ``max_k``, for tuning top-k retrieval."""
    is_gold = F.col("is_gold")
    cutoffs = range(1, max_k + 1)
    recalls = [
        F.try_divide(
            F.count_if(is_gold & (F.col("passage_rank") <= k)), F.count_if(is_gold)
        )
        for k in cutoffs
    ]
    curves_df = (
        rank_passages(read_table(spark, warehouse, "qa_samples"))
        .groupBy("question_id", "model")
        .agg(
            F.array(*recalls).alias("recalls"),
            (F.bool_or(is_gold) & F.bool_or(~is_gold)).alias("has_both"),
        )
        .filter("has_both")
    )
    return (
        curves_df.select("model", F.posexplode("recalls").alias("index", "recall"))
        .groupBy("model", (F.col("index") + 1).alias("k"))
        .agg(
            F.count("*").alias("questions"),
            F.avg("recall").alias("mean_recall"),
            F.avg(F.signum("recall")).alias("hit_rate"),
        )
    )


def _metric_for_model(model: str, metric: str) -> Column:
    return F.when(F.col("model") == model, F.col(metric))
