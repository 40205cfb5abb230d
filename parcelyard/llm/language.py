"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each row is classified on its full text, so duplicate texts get the same language and empty input gives empty output.
Input columns that share a name with an output column are overwritten; all others are preserved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column
from parcelyard.llm.batches import (
    CHUNK_ROWS,
    map_codepoints,
    chunked_udf,
    iter_chunks,
    flatten_codepoints,
    pad_texts,
    segment_sum,
)
from parcelyard.llm.frames import sanitize_text

UNDETERMINED = "und"

# Fibonacci hashing multiplier: an odd number with well-mixed bits, close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``bucket_bits`` bits.

    Texts are lowercased, and each run of characters between words is collapsed to a single space.
    """

    longest: int = 3
    bucket_bits: int = 16

    def __post_init__(self) -> None:
        if CHUNK_ROWS << self.bucket_bits > 1 << 32:
            raise ValueError("A row number and a bucket must fit into 32 bits together")

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a chunk's text-by-bucket count matrix in CSR layout: row offsets, bucket indices and counts."""
        codepoints, offsets = flatten_codepoints(
            pad_texts(pc.utf8_lower(texts), " ", " ")
        )
        is_word_char = map_codepoints(
            codepoints, partial(pc.match_substring_regex, pattern=r"[\pL\pM]")
        )
        keep_mask = is_word_char | np.roll(is_word_char, 1)
        keep_mask[offsets[:-1]] = True
        characters = np.where(is_word_char, codepoints, _SPACE).compress(keep_mask)
        row_keys = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << self.bucket_bits, np.diff(offsets)
        ).compress(keep_mask)

        hashes = np.zeros(len(characters) + 1, np.uint32)
        flat_indices = []
        for shift in range(self.longest):
            hashes = hashes[:-1]
            hashes = ((hashes ^ hashes >> 15) + characters[shift:]) * _HASH_MULTIPLIER
            within_text = row_keys[shift:] == row_keys[: len(hashes)]
            flat_indices.append(
                (row_keys[shift:] | hashes >> 32 - self.bucket_bits)[within_text]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row_offsets = np.searchsorted(
            flat_indices >> self.bucket_bits, np.arange(len(texts) + 1)
        )
        return (
            row_offsets,
            (flat_indices & (1 << self.bucket_bits) - 1).astype(np.intp),
            counts,
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Holds ``log_priors`` per language and ``log_probabilities`` per language and bucket, sorted by language name."""

    ngrams: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    df: DataFrame,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
    ngrams: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the n-gram counts of all documents with a non-null language.

    Counts are pre-aggregated per task before the shuffle. The model matrix has at most ``max_languages`` rows
    regardless of corpus size; more languages raise a ``ValueError``.
    """
    labelled_df = df.select(
        sanitize_text(text).alias("text"), column(language).alias("language")
    ).dropna()
    doc_counts = dict(
        labelled_df.groupBy("language").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    languages = sorted(doc_counts)

    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, ngrams, languages), "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), 1 << ngrams.bucket_bits))
    counts.put(totals["cell"].to_numpy(), totals["count"].to_numpy())

    # Buckets unseen in every language carry no signal. Smoothing them would favour the languages with the least text.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    priors = np.array(
        [doc_counts[name] / sum(doc_counts.values()) for name in languages]
    )
    return LanguageModel(ngrams, languages, np.log(priors), log_probabilities)


def identify_languages(
    df: DataFrame, model: LanguageModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language (the first by name on a tie), and ``score``, its posterior.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model is empty.
    """
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    predict = partial(_predict, model.ngrams, model.languages, model.log_priors)
    prediction = chunked_udf(
        lambda: partial(predict, broadcast_log_probs.value),
        "language string, score double",
    )(sanitize_text(text))
    return df.withColumns({"lang_pred": prediction.language, "score": prediction.score})


def _count_ngrams(
    ngrams: NgramHasher, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(languages), 1 << ngrams.bucket_bits), np.int64)
    for batch in batches:
        for language in batch["language"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                _, buckets, counts = ngrams.counts(texts)
                np.add.at(totals[languages.index(language.as_py())], buckets, counts)
    flat_indices = np.flatnonzero(totals)
    yield pa.record_batch({"cell": flat_indices, "count": totals.take(flat_indices)})


def _predict(
    ngrams: NgramHasher,
    languages: list[str],
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
    texts: pa.Array,
) -> pa.StructArray:
    language_indices = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        offsets, buckets, counts = ngrams.counts(texts)
        log_joint = (
            np.array(
                [
                    segment_sum(row.take(buckets) * counts, offsets)
                    for row in log_probabilities
                ]
            ).T
            + log_priors
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        log_joint = log_joint[has_letter]
        language_indices[has_letter] = log_joint.argmax(axis=1)
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    predicted_languages = pa.array([*languages, UNDETERMINED]).take(language_indices)
    return pa.StructArray.from_arrays(
        [predicted_languages, pa.array(scores)], ["language", "score"]
    )
