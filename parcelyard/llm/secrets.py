"""Key and password detection using regex patterns for known formats and a randomness score for the rest.

Two character-level Markov models are trained on labelled samples: one on random strings and one on ordinary words and
identifiers. A long run of key characters is flagged as a secret if it is much more likely under the first model.

Rows are scanned independently, so duplicates get the same spans and empty input yields empty output. An existing
``spans`` column is overwritten; all other columns are preserved.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName
from parcelyard.llm.batches import (
    map_codepoints,
    chunked_udf,
    flatten_bytes,
    flatten_codepoints,
    pad_texts,
    find_true_runs,
    segment_sum,
)
from parcelyard.llm.frames import bind_once, sample_texts, sanitize_text
from parcelyard.llm.spans import (
    PLACEHOLDER,
    SPANS_TYPE,
    Pattern,
    Span,
    find_spans,
    redact,
    spans_to_arrow,
    with_further,
)

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

PATTERNS = (
    Pattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        hint="(?i)passw|secret|token|api_?key",
        is_valid=lambda match: len(match[2]) >= 6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Pattern("hex", "[0-9a-f]{24,}", hint="[0-9a-f]{24}"),
)
RANDOM_KIND = "random"

_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
# The model vocabulary is the key characters, then a symbol for any other byte, then a start-of-string symbol.
_OTHER, _START, _SYMBOLS = range(len(_KEY_CHARACTERS), len(_KEY_CHARACTERS) + 3)
# Interpolation weight that the unigram, bigram and trigram estimates each give to the next lower-order estimate.
_BACK_OFF = 0.35


@dataclass(frozen=True, eq=False)
class SecretModel:
    """Log-likelihood ratios (natural log, random vs. ordinary) of each symbol given the previous two.

    A run of at least ``min_length`` key characters is a secret if its mean log ratio is at least ``min_ratio``.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_ratio: float = 0.4

    def mean_ratios(self, values: pa.Array) -> np.ndarray:
        trigrams, offsets = _encode_trigrams(values)
        return segment_sum(
            self.log_ratios.take(trigrams).astype(float), offsets
        ) / np.maximum(np.diff(offsets), 1)

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        return list(
            map(with_further, find_spans(PATTERNS, texts), self._random_spans(texts))
        )

    def _random_spans(self, texts: pa.Array) -> list[list[Span]]:
        codepoints, offsets = flatten_codepoints(pad_texts(texts, "", " "))
        runs = find_true_runs(
            map_codepoints(
                codepoints,
                lambda characters: pc.is_in(characters, pa.array(_KEY_CHARACTERS)),
            )
        )
        runs = runs[runs[:, 1] - runs[:, 0] >= self.min_length]
        candidates = pa.array(
            [codepoints[start:end].astype(np.uint8).tobytes() for start, end in runs],
            pa.binary(),
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for run in runs[self.mean_ratios(candidates) >= self.min_ratio]:
            row = offsets.searchsorted(run[0], side="right") - 1
            spans[row].append(Span(RANDOM_KIND, *(run - offsets[row]).tolist()))
        return spans


def fit_secret_model(samples_df: DataFrame) -> SecretModel:
    """Fit the model from trigram counts over rows with a ``value`` and an ``is_random`` label. Nulls are ignored.

    Only two fixed-size count tables are collected. Without samples both models are uniform and nothing scores as random.
    """
    partial_counts_df = (
        samples_df.select("value", "is_random")
        .dropna()
        .mapInArrow(_count_trigrams, "cell long, count long")
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((2, _SYMBOLS, _SYMBOLS, _SYMBOLS))
    counts.put(totals["cell"].to_numpy(), totals["count"].to_numpy())
    ordinary_probs, random_probs = map(_smoothed_probabilities, counts)
    return SecretModel(np.log(random_probs / ordinary_probs).astype(np.float16))


def build_training_samples(
    docs: DataFrame, text: ColumnOrName = "text", max_texts: int = 200
) -> DataFrame:
    """Generate synthetic labelled samples from the words in up to ``max_texts`` texts of an unlabelled corpus.

    Negative samples are words and identifiers built from adjacent words (snake_case, camelCase, etc.), some with
    numbers. Positive samples are digests of those words in common key encodings.
    """
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/-])(?:[A-Z]?[a-z]+|[A-Z]+)(?![\w+/-])"), 0
    )
    bigrams = bind_once(
        words,
        lambda tokens: F.arrays_zip(
            tokens.alias("a"), F.slice(tokens, 2, F.size(tokens)).alias("b")
        ),
    )
    bigrams_df = (
        sample_texts(docs, text, max_texts)
        .select(F.inline(bigrams))
        .toDF("a", "b")
        .fillna("")
        .distinct()
    )

    first, second = F.lower("a"), F.lower("b")
    digest = F.sha2(F.concat_ws(" ", "a", "b"), 224)
    number = F.left(
        F.conv(F.left(digest, F.lit(15)), 16, 10),
        F.pmod(F.hash("a", "b"), F.lit(18)) + 1,
    )
    ordinary_variants = [
        F.col("a"),
        F.upper(first),
        F.concat_ws("_", first, second),
        F.upper(F.concat_ws("_", first, second)),
        F.concat(first, F.initcap(second)),
        F.concat(F.initcap(first), F.initcap(second), F.left(number, F.lit(2))),
        F.concat_ws("-", first, second, number),
        F.concat_ws("/", number, first, second),
    ]
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    random_variants = [base64, url_safe, base62] * 2 + [
        F.upper(base62),
        F.lower(base62),
        digest,
        F.upper(digest),
    ]

    def pick_by_hash(variants: list[Column]) -> Column:
        return F.elt(F.pmod(F.hash("b", "a"), F.lit(len(variants))) + 1, *variants)

    stacked_samples = F.stack(
        F.lit(2),
        pick_by_hash(ordinary_variants),
        F.lit(False),
        pick_by_hash(random_variants),
        F.lit(True),
    )
    return bigrams_df.select(stacked_samples.alias("value", "is_random"))


def scan_secrets(
    docs: DataFrame, model: SecretModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``spans``, sorted by start offset and then by kind: ``assign``, ``access``, ``hex`` and ``random``.

    Spans of different kinds may overlap, but a ``random`` span contained in another span is dropped. Null or empty
    texts have no spans. No shuffle is required, and time is linear in text length.
    """

    def scan_texts(texts: pa.Array) -> pa.Array:
        return spans_to_arrow(model.scan(texts))

    return docs.withColumn(
        "spans", chunked_udf(lambda: scan_texts, SPANS_TYPE)(sanitize_text(text))
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace every span that ``scan_secrets`` detects with ``placeholder``. Null texts stay null."""

    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact, texts.to_pylist(), model.scan(texts), repeat(placeholder)),
            pa.string(),
        )

    redacted = chunked_udf(lambda: redact_texts, "string")(sanitize_text(text))
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), redacted))


def _encode_trigrams(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the trigram ending at each byte, and the byte offsets of the values."""
    data, offsets = flatten_bytes(values)
    byte_to_symbol = np.full(256, _OTHER)
    byte_to_symbol[list(_KEY_CHARACTERS.encode())] = range(len(_KEY_CHARACTERS))
    trigrams = symbols = byte_to_symbol.take(data)
    for stride in (_SYMBOLS, _SYMBOLS**2):
        symbols = np.roll(symbols, 1)
        symbols[offsets[offsets < len(data)]] = _START
        trigrams = trigrams + stride * symbols
    return trigrams, offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, _SYMBOLS**3), np.int64)
    for batch in batches:
        for is_random, counts in enumerate(totals):
            trigrams, _ = _encode_trigrams(
                batch["value"].filter(pc.equal(batch["is_random"], bool(is_random)))
            )
            counts += np.bincount(trigrams, minlength=len(counts))
    nonzero_indices = np.flatnonzero(totals)
    yield pa.record_batch(
        {"cell": nonzero_indices, "count": totals.take(nonzero_indices)}
    )


def _smoothed_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | previous two symbols). Rare contexts are smoothed more toward lower-order estimates."""
    estimate = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        smoothed = (counts + _SYMBOLS * estimate) / (
            counts.sum(axis=-1, keepdims=True) + _SYMBOLS
        )
        estimate = (1 - _BACK_OFF) * smoothed + _BACK_OFF * estimate
    return estimate
