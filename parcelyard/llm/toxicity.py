"""Toxicity scoring with a factorization machine over hashed terms.

Besides a weight per term, the model learns pairwise interactions, such as an insult next to the name of a group when
each is harmless alone. Terms are words and their stems, so a form of an insult unseen in training is still recognized
by its stem. A word counts once however often it occurs, and a stem once per distinct word that has it, capped at three.
Counts are not normalized by text length, so an insult has the same weight in a long text as in a short one.

Rows are scored independently, so duplicates get the same score and empty input gives empty output. Input columns with
the same name as an output column are overwritten, and all others pass through.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName
from parcelyard.llm.batches import (
    ChunkFunction,
    chunked_udf,
    unflatten_bytes,
    flatten_bytes,
)
from parcelyard.llm.factorization import FactorizationMachine, TrainingConfig
from parcelyard.llm.frames import sanitize_text
from parcelyard.llm.terms import hashed_terms
from parcelyard.scratch import materialize

THRESHOLD = 0.7

# In a large vocabulary, some terms reach a G statistic of about 10 by chance. A weight's prior is narrow below that
# level and widens above it, so the thousands of harmless terms in a long text do not add up to a false positive.
_CHANCE_EVIDENCE = 10.0
_MAX_WEIGHT_SPREAD = 10.0
_FACTOR_SPREAD = 0.2
_MAX_TERM_FREQUENCY = 3
_NUM_BUCKETS = 1 << 15


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A factorization machine whose features are the hashed ``terms``, in order, then the out-of-vocabulary buckets."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 6000,
    max_terms: int = 2048,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses at most ``max_rows_per_class`` documents from each class, sampled by a hash of their id. Every term
    maps to a weight and a latent factor. The ``max_terms`` most informative and frequent terms get dedicated features,
    to avoid hash collisions with harmless words; all others are hashed into a fixed number of buckets.

    Null ids and labels are ignored. Documents are deduplicated by id and by text, and count as toxic if any of their
    labels is toxic. If there are no labelled documents, every score is 0.5.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, max_rows_per_class), "toxicity-examples"
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    doc_terms = chunked_udf(lambda: hashed_terms, "array<long>")(F.col("text"))
    term_stats = examples.select(
        F.explode_outer(F.array_distinct(doc_terms)).alias("term"), "toxic"
    ).groupBy("term")
    term_stats = term_stats.agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    doc_freq = (F.col("in_toxic") + F.col("in_clean")).alias("holders")
    g_stat = _g_statistic(class_counts.get(True, 0), class_counts.get(False, 0)).alias(
        "evidence"
    )
    term_stats = materialize(
        term_stats.dropna(subset="term").select("term", doc_freq, g_stat),
        "toxicity-terms",
    )
    top_terms = term_stats.orderBy(
        (F.col("evidence") + F.sqrt("holders") / 2).desc(), "term"
    ).limit(max_terms)
    vocab = top_terms.toArrow()
    terms = vocab["term"].to_numpy()
    # Each bucket's priors are derived from its most frequent term.
    buckets = (
        term_stats.join(F.broadcast(top_terms), "term", "left_anti")
        .groupBy(F.pmod("term", F.lit(_NUM_BUCKETS)).alias("bucket"))
        .agg(F.max(F.struct("holders", "evidence")).alias("first"))
        .select("bucket", "first.*")
        .toArrow()
    )
    feature_dtype = np.min_scalar_type(len(terms) + _NUM_BUCKETS)

    def pack_features(texts: pa.Array) -> pa.Array:
        features, offsets = _extract_features(texts, terms)
        return unflatten_bytes(
            features.astype(feature_dtype).view(np.uint8),
            offsets * feature_dtype.itemsize,
        )

    doc_features = chunked_udf(lambda: pack_features, "binary")(F.col("text")).alias(
        "features"
    )
    rows = (
        examples.select(F.xxhash64("text").alias("order"), doc_features, "toxic")
        .toArrow()
        .sort_by("order")
    )
    data, offsets = flatten_bytes(
        rows["features"].cast(pa.large_binary()).combine_chunks()
    )
    features = data.view(feature_dtype)
    priors = _prior_scales(vocab, buckets, len(features) / max(len(rows), 1))
    machine = training.fit(
        features, offsets // feature_dtype.itemsize, rows["toxic"].to_numpy(), *priors
    )
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: ColumnOrName = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``. Requires no shuffle.

    A null or empty text gets the same score as a text with no known terms.
    """
    scored = docs.withColumn("score", _score(docs.sparkSession, model, text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_non_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: ColumnOrName = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_score(docs.sparkSession, model, text) < threshold)


def _score(spark: SparkSession, model: ToxicityModel, text: ColumnOrName) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.terms, vars(model.machine)))

    def make_scorer() -> ChunkFunction:
        terms, parameters = broadcast_model.value
        machine = FactorizationMachine(**parameters)
        return lambda texts: pa.array(
            machine.probabilities(*_extract_features(texts, terms))
        )

    return chunked_udf(make_scorer, "double")(sanitize_text(text))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int
) -> DataFrame:
    """Return a deduplicated, stratified sample. Ids are sampled first, so that only sampled texts are shuffled."""
    doc_labels = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    toxic_sample, clean_sample = (
        doc_labels.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows_per_class)
        for is_toxic in (True, False)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Compute the G statistic of the 2x2 contingency table of term presence against the label."""
    doc_freq = F.col("in_toxic") + F.col("in_clean")
    doc_fraction = doc_freq / max(n_toxic + n_clean, 1)
    cells = [
        (F.col("in_toxic"), n_toxic * doc_fraction),
        (F.col("in_clean"), n_clean * doc_fraction),
        (n_toxic - F.col("in_toxic"), n_toxic * (1 - doc_fraction)),
        (n_clean - F.col("in_clean"), n_clean * (1 - doc_fraction)),
    ]
    return 2 * sum(
        F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)
        for count, expected in cells
    )


def _prior_scales(
    vocab: pa.Table, buckets: pa.Table, terms_per_text: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prior scales of each feature's weight and latent factor.

    A term whose document frequency is below ``terms_per_text`` has more possible interactions than training examples.
    Its bucket's factor is regularized accordingly, to keep rare words from overfitting their training texts.
    """
    doc_freq, g_stat = (
        np.bincount(
            buckets["bucket"].to_numpy(), buckets[name].to_numpy(), _NUM_BUCKETS
        )
        for name in ("holders", "evidence")
    )
    g_stat = np.append(vocab["evidence"].to_numpy(), g_stat)
    support = np.append(
        np.ones(len(vocab)), np.minimum(doc_freq / max(terms_per_text, 1), 1)
    )
    return (
        np.minimum((g_stat / _CHANCE_EVIDENCE) ** 2, _MAX_WEIGHT_SPREAD),
        _FACTOR_SPREAD * support,
    )


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature indices, each repeated by its capped term frequency, and the per-text offsets."""
    doc_terms = hashed_terms(texts)
    hashes = doc_terms.flatten()
    rows = doc_terms.value_parent_indices().to_numpy()
    feature_ids = pc.coalesce(
        pc.index_in(hashes, pa.array(terms)),
        len(terms) + hashes.to_numpy() % _NUM_BUCKETS,
    )
    keys, counts = np.unique(rows << 32 | feature_ids.to_numpy(), return_counts=True)
    rows, features = np.divmod(
        np.repeat(keys, np.minimum(counts, _MAX_TERM_FREQUENCY)), 1 << 32
    )
    return features, np.searchsorted(rows, np.arange(len(texts) + 1))
