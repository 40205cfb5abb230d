"""Pipeline that turns raw documents into a packing plan for training sequences.

Filters out low-quality documents, then toxic documents, then near duplicates. The remaining documents have their
secrets redacted and are packed into sequences. ``sf_dir`` is a directory containing the Parquet tables ``documents``
and ``labels``. Every stage except the last preserves its input columns, regardless of their names. Text is never
truncated, only ``doc_id`` and ``text`` affect the result, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.llm import quality, queries, secrets, toxicity
from parcelyard.scratch import materialize, temporary_scratch
from parcelyard.session import build_session


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Documents with null or empty text are dropped."""
    return quality.filter_by_quality(docs, quality.prose_rules())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Without labels, keep all rows."""
    return toxicity.filter_non_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster: the one with the lowest id, even if that row is duplicated."""
    return queries.SIMHASH.deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if present. Null text stays null."""
    redacted = secrets.redact_secrets(
        docs, secrets.fit_secret_model(secrets.build_training_samples(docs))
    )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its assigned sequence and its offset in that sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packing plan")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
