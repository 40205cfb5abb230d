"""Nearest-neighbour search over the pooled passages of all questions, as in a production retriever."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.vectors import is_valid_vector
from parcelyard.operators.neighbours import approximate_neighbours, exact_neighbours
from parcelyard.plans.retrieval.ranking import CHALLENGER, TOP_K
from parcelyard.sources.warehouse import read_table

# Embedding dimension of the challenger model.
DIMENSIONS = 32

_HIT_COLUMNS = (
    "question_id",
    "passage_rank",
    "source_question_id",
    "passage_no",
    "score",
)


def get_queries_and_pool(
    questions_df: DataFrame, model: str, dimensions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and passages that have a valid vector for ``model``."""
    has_valid_vector = is_valid_vector("vector", dimensions)
    queries_df = questions_df.select(
        "question_id", F.col(f"{model}_vec").alias("vector")
    )
    labelled_vectors = F.arrays_zip(
        F.col("contexts.is_gold").alias("is_gold"),
        F.col(f"contexts.{model}_vec").alias("vector"),
    )
    passages_df = questions_df.select(
        "question_id", F.posexplode(labelled_vectors).alias("index", "passage")
    ).select(
        F.col("question_id").alias("source_question_id"),
        (F.col("index") + 1).alias("passage_no"),
        F.col("passage.is_gold").eqNullSafe(True).alias("is_gold"),
        "passage.vector",
    )
    return queries_df.filter(has_valid_vector), passages_df.filter(has_valid_vector)


def pooled_passage_search(
    spark: SparkSession,
    warehouse: str,
    k: int = TOP_K,
    model: str = CHALLENGER,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the ``k`` most similar passages in the pool for each question, flagging its own gold passages."""
    queries_df, pool_df = get_queries_and_pool(
        read_table(spark, warehouse, "qa_samples"), model, dimensions
    )
    is_own_gold = F.col("is_gold") & (
        F.col("source_question_id") == F.col("question_id")
    )
    hits_df = exact_neighbours(queries_df, pool_df, k).withColumnRenamed(
        "rank", "passage_rank"
    )
    return hits_df.select(*_HIT_COLUMNS, is_own_gold.alias("own_gold"))


def pooled_search_approx(
    spark: SparkSession,
    warehouse: str,
    k: int = TOP_K,
    model: str = CHALLENGER,
    dimensions: int = DIMENSIONS,
    num_cells: int | None = None,
    num_probes: int | None = None,
) -> DataFrame:
    """Return each question's approximate ``k`` nearest passages, for pools too large for exhaustive search.

    The pool is split into ``num_cells`` cells and each query probes ``num_probes``; see ``approximate_neighbours``.
    """
    queries_df, pool_df = get_queries_and_pool(
        read_table(spark, warehouse, "qa_samples"), model, dimensions
    )
    hits_df = approximate_neighbours(
        queries_df, pool_df.drop("is_gold"), k, num_cells, num_probes
    )
    return hits_df.withColumnRenamed("rank", "passage_rank").select(*_HIT_COLUMNS)
