"""Ranking of each question's candidate passages. Vectors for a model ``m`` are stored in the ``m_vec`` fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import pushdown_barrier
from parcelyard.functions.text import empty_to_null
from parcelyard.functions.vectors import SCORE_DECIMALS, cosine_similarity, l2_norm
from parcelyard.sources.warehouse import read_table

BASE, CHALLENGER = "base", "challenger"
MODELS = (BASE, CHALLENGER)
TOP_K = 5

# A title containing an entity counts as that entity's page only if shorter than this; otherwise it is just a mention.
TARGET_TITLE_LIMIT = 20
DISPLAY_TITLE_LENGTH = 50


def query_entities() -> Column:
    """Return the non-null entities of a question's first sub-question, or an empty array if there are none."""
    return F.coalesce(F.array_compact(F.get("sub_questions.entities", 0)), F.array())


def search_query() -> Column:
    """Return the query entities joined by spaces, or null if there are none."""
    entities = query_entities()
    return F.when(F.size(entities) > 0, F.array_join(entities, " "))


def main_entity() -> Column:
    """Return the first entity of the first sub-question in lowercase, or null if it is missing or empty."""
    return empty_to_null(F.lower(F.get(F.get("sub_questions.entities", 0), 0)))


def rank_passages(
    questions_df: DataFrame, models: Sequence[str] = MODELS, **extra_cols: Column
) -> DataFrame:
    """Return one row per question, model and passage, with ``passage_rank``, ``passage_no``, ``score`` and ``is_gold``.

    Each of ``extra_cols`` is an array with one element per passage and becomes an additional output column.

    A question's candidates are stored in its own row, so they are sorted within the array without a shuffle. A question
    with no passages keeps one row per model, with a null rank.
    """
    query_norms = F.struct(*(l2_norm(f"{model}_vec").alias(model) for model in models))
    rankings = F.create_map(
        *(
            expr
            for model in models
            for expr in (F.lit(model), _ranking(model, extra_cols))
        )
    )
    return (
        questions_df.withColumn("norms", pushdown_barrier(query_norms))
        .select("question_id", F.explode(rankings).alias("model", "ranking"))
        .select(
            "question_id",
            "model",
            F.posexplode_outer("ranking").alias("index", "passage"),
        )
        .select(
            "question_id",
            "model",
            (F.col("index") + 1).alias("passage_rank"),
            "passage.*",
        )
        .fillna(False, "is_gold")
    )


def target_passage_flags() -> Column:
    """Flag each passage whose title contains the question's main entity and is shorter than ``TARGET_TITLE_LIMIT``."""
    entity = main_entity()
    return F.transform(
        "contexts.title",
        lambda title: (F.length(title) < TARGET_TITLE_LIMIT)
        & F.lower(title).contains(entity),
    )


def top_passages(spark: SparkSession, warehouse: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` candidate passages per question and model, labelled as gold or distractor."""
    ranked_df = rank_passages(
        read_table(spark, warehouse, "qa_samples"), title=F.col("contexts.title")
    )
    return ranked_df.filter(F.col("passage_rank") <= k).select(
        "question_id",
        "model",
        "passage_rank",
        "passage_no",
        "score",
        F.substring("title", 1, DISPLAY_TITLE_LENGTH).alias("title"),
        F.when(F.col("is_gold"), "[GOLD]").otherwise("[DIST]").alias("marker"),
    )


def target_passage_rank(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the best rank of a passage whose title matches the main entity, per question and model."""
    questions_df = read_table(spark, warehouse, "qa_samples").filter(
        main_entity().isNotNull()
    )
    ranked_df = rank_passages(questions_df, is_target=target_passage_flags())
    target_rank = F.when(F.col("is_target"), F.col("passage_rank"))
    return ranked_df.groupBy("question_id", "model").agg(
        F.min(target_rank).alias("target_rank"),
        F.min_by("score", target_rank).alias("target_score"),
        F.min_by("passage_no", target_rank).alias("passage_no"),
    )


def _ranking(model: str, extra_cols: dict[str, Column]) -> Column:
    """Sort a question's passages by descending score, preserving their original order on ties."""
    vectors = F.col(f"contexts.{model}_vec")
    fields = {
        "passage_no": F.transform(vectors, lambda _, index: index + 1),
        "score": F.transform(
            vectors,
            lambda vector: cosine_similarity(
                f"{model}_vec", vector, F.col("norms")[model]
            ),
        ),
        "is_gold": F.col("contexts.is_gold"),
        **extra_cols,
    }

    def with_sort_key(passage: Column) -> Column:
        return F.struct(
            (-F.round(passage["score"], SCORE_DECIMALS)).alias("key"),
            passage.alias("passage"),
        )

    passages = F.arrays_zip(*(values.alias(name) for name, values in fields.items()))
    return F.sort_array(F.transform(passages, with_sort_key))["passage"]
