"""Queries that run each corpus operator with production settings on a full table from a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding, label). Large outputs, such as token ids, are reported as digests.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import any_of
from parcelyard.llm import (
    bpe,
    language,
    packing,
    personal_data,
    quality,
    secrets,
    toxicity,
    url_filter,
)
from parcelyard.llm.embedding_dedup import cluster_embedding_duplicates
from parcelyard.llm.simhash import SimHash
from parcelyard.llm.spans import Pattern, format_spans, filter_pattern_spans
from parcelyard.llm.token_cache import ID_BYTES
from parcelyard.llm.url_filter import ALLOW, BLOCK, ListRule
from parcelyard.sources.warehouse import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
SIMHASH = SimHash(shingle_words=3, max_distance=2)
MIN_COSINE = 0.98
URL_LISTS = (
    ListRule(BLOCK, "net", "/"),
    ListRule(ALLOW, "example.net", "/en/"),
    ListRule(BLOCK, "example.com", "/de/"),
    ListRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set, whose labels are never trained on. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def train_toxicity_model(
    spark: SparkSession, tables_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``tables_dir``, excluding the holdout set."""
    labels_df = read_corpus_table(spark, tables_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity_model(read_corpus_table(spark, tables_dir), labels_df)


def packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return the placement of each document piece in 4096-token sequences, with a checksum of its token ids."""
    tokenizer_path = _tokenizer_file(tokenizers, "word_bpe_49k.json")
    pieces_df = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, word_by_word=True
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(
    spark: SparkSession, tables_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the sequence packing plan for all documents."""
    return packing_plan(read_corpus_table(spark, tables_dir), tokenizers)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its URL.

    Pages have no reviewed labels, so rules are mined from the allowlist and blocklist verdicts. When no list entry
    matches, the label falls back to whether the hostname contains a spam word.
    """
    pages_df = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    is_blocked = F.coalesce(F.col("verdict") == BLOCK, url_filter.has_spam_word("host"))
    mined_rules = url_filter.mine_rules(
        url_filter.with_list_verdicts(pages_df, URL_LISTS), is_blocked
    )
    return url_filter.classify_urls(pages_df, URL_LISTS, mined_rules).drop("url")


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate cluster."""
    clusters_df = SIMHASH.classes(read_corpus_table(spark, tables_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    ranks = bpe.load_ranks(_tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"))
    return bpe.encode(
        read_corpus_table(spark, tables_dir), ranks, round_trip=True
    ).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    scored_df = toxicity.score_toxicity(
        read_corpus_table(spark, tables_dir), train_toxicity_model(spark, tables_dir)
    )
    return scored_df.select("doc_id", held_out(), "score", "predicted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base rules, and whether it passes all rules."""
    docs = read_corpus_table(spark, tables_dir).select("doc_id", "text")
    base_failed = any_of(
        rule.rejects
        for rule in quality.base_rules(F.col("n_words"), F.col("n_repeat_words"))
    )
    passes_rules = F.when(base_failed, False).otherwise(
        quality.rejection_reason(docs, quality.heuristic_rules()).isNull()
    )
    return (
        quality.with_quality_metrics(docs)
        .withColumns({"base_failed": base_failed, "kept": passes_rules})
        .drop("text")
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's similarity links and near-duplicate cluster."""
    return cluster_embedding_duplicates(
        read_corpus_table(spark, tables_dir, "embeddings"), MIN_COSINE
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all documents outside the holdout set."""
    docs = read_corpus_table(spark, tables_dir)
    model = language.fit_language_model(docs.filter(~held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the secrets detected in each document."""
    docs = read_corpus_table(spark, tables_dir)
    model = secrets.fit_secret_model(secrets.build_training_samples(docs))
    return _summarize_findings(secrets.scan_secrets(docs, model), secrets.PATTERNS)


def personal_data_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the PII detected in each document."""
    docs = read_corpus_table(spark, tables_dir)
    tagger = personal_data.fit_tagger(personal_data.label_by_patterns(docs))
    return _summarize_findings(
        personal_data.scan_personal_data(docs, tagger), personal_data.PATTERNS
    )


def _summarize_findings(
    scanned_df: DataFrame, patterns: Sequence[Pattern]
) -> DataFrame:
    """Return counts and a digest of the pattern matches, which are model-independent, plus the list of all spans."""
    kinds = [pattern.kind for pattern in patterns]
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_pattern_spans("spans", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_pattern_spans("spans", *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def _tokenizer_file(directory: str | None, filename: str) -> str:
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)
