"""Text embedding and end-to-end model comparison from raw text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.plans.retrieval.encoders import Encoder
from parcelyard.plans.retrieval.metrics import compare_models
from parcelyard.plans.retrieval.ranking import (
    BASE,
    CHALLENGER,
    TOP_K,
    query_entities,
    search_query,
)
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import read_table

BASE_ENCODER = Encoder(BASE)
INSTRUCTED_ENCODER = Encoder(
    CHALLENGER, query_prefix="query: ", passage_prefix="passage: "
)


def embed_texts(questions_df: DataFrame, encoders: Sequence[Encoder]) -> DataFrame:
    """Return one ``vector`` per text and model, skipping null texts. ``passage_no`` 0 is the question's query."""
    embedding_cols = (
        encoder.vectors(search_query(), F.col("contexts.text")).alias(encoder.name)
        for encoder in encoders
    )
    return (
        questions_df.select("question_id", *embedding_cols)
        .unpivot("question_id", None, "model", "vectors")
        .select(
            "question_id",
            "model",
            F.posexplode("vectors").alias("passage_no", "vector"),
        )
        .filter(F.col("vector").isNotNull())
        .select("question_id", "passage_no", "model", "vector")
    )


def with_text_vectors(
    questions_df: DataFrame, encoders: Sequence[Encoder]
) -> DataFrame:
    """Replace the stored vectors with each encoder's embeddings. Null passage text is encoded as an empty string."""
    texts = F.transform("contexts.text", lambda text: F.coalesce(text, F.lit("")))
    vector_fields = {
        f"{encoder.name}_vec": encoder.vectors(search_query(), texts)
        for encoder in encoders
    }
    encoded_df = questions_df.withColumn(
        "encoded",
        F.struct(*(vectors.alias(name) for name, vectors in vector_fields.items())),
    )

    def get_vectors_at(index: Column) -> list[Column]:
        return [
            F.get(F.col("encoded")[name], index).alias(name) for name in vector_fields
        ]

    def with_vectors(passage: Column, index: Column) -> Column:
        return F.struct(
            passage["title"].alias("title"),
            passage["is_gold"].alias("is_gold"),
            *get_vectors_at(index + 1),
        )

    contexts = F.transform("contexts", with_vectors).alias("contexts")
    return encoded_df.select(
        "question_id", "sub_questions", *get_vectors_at(F.lit(0)), contexts
    )


def run_passage_embedding(
    spark: SparkSession,
    warehouse: str,
    table_path: str,
    encoders: Sequence[Encoder] = (BASE_ENCODER, INSTRUCTED_ENCODER),
) -> None:
    """Encode all queries and passages with each encoder, and store the vectors as a table."""
    Table(spark, table_path).overwrite(
        embed_texts(read_table(spark, warehouse, "qa_samples"), encoders)
    )


def entity_queries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build each question's search query from the entities in its first sub-question."""
    queries_df = read_table(spark, warehouse, "qa_samples").select(
        "question_id",
        search_query().alias("query_text"),
        F.size(query_entities()).alias("entities"),
    )
    return queries_df.filter(F.col("entities") > 0)


def passage_embedding(spark: SparkSession, warehouse: str) -> DataFrame:
    """Embed all queries and passages with the two placeholder encoders and return the stored vectors."""
    table_path = new_scratch_folder(spark, "embeddings")
    run_passage_embedding(spark, warehouse, table_path)
    return Table(spark, table_path).read()


def retrieval_eval_from_text(
    spark: SparkSession,
    warehouse: str,
    base: Encoder = BASE_ENCODER,
    challenger: Encoder = INSTRUCTED_ENCODER,
    k: int = TOP_K,
) -> DataFrame:
    """Encode raw text, rank passages and return one row of mean metrics per model, flagging the chosen model."""
    questions_df = with_text_vectors(
        read_table(spark, warehouse, "qa_samples"), [base, challenger]
    )
    model_structs = [
        F.struct(
            F.lit(encoder.name).alias("model"),
            "questions",
            F.col(f"{role}_recall").alias("mean_recall"),
            F.col(f"{role}_separation").alias("mean_separation"),
            (F.col("choice") == encoder.name).alias("chosen"),
        )
        for role, encoder in (("base", base), ("challenger", challenger))
    ]
    return compare_models(questions_df, base.name, challenger.name, k).select(
        F.inline(F.array(*model_structs))
    )
