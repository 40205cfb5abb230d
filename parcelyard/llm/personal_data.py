"""Personal data in texts: what has a fixed form by pattern, and more by a skip-chain conditional random field.

The field reads every token. It sees what the patterns found as one feature among others, and its skip edges carry a
label from a clear mention, such as "Dr Rahma", to the bare repeats of that word anywhere in the same text.

Every row is scanned by itself, so repeats get the same spans and an empty table stays empty. An input column named
``spans`` is replaced, and all others pass through.
"""

# Annotations stay text, because the regex module's types cannot be sent along with a task.
from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName
from parcelyard.llm.batches import ChunkFunction, chunked_udf
from parcelyard.llm.frames import sample_texts, sanitize_text
from parcelyard.llm.skip_chain import Graph, SkipChain
from parcelyard.llm.spans import (
    SPANS_TYPE,
    Pattern,
    Span,
    find_spans,
    spans_to_arrow,
    with_further,
)
from parcelyard.llm.token_graph import PATTERN_FEATURE_OFFSET, Tokens


def _digits(match: regex.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_ipv4(match: regex.Match) -> bool:
    return all(
        (len(part), part) <= (3, "255")
        for part in (part.lstrip("0") for part in match[0].split("."))
    )


def _is_valid_card_number(match: regex.Match) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return len(digits) <= 19 and luhn_sum % 10 == 0


# If a match fails after its first run of characters, it fails from every later start in that run too. (*SKIP) says
# so, which keeps the search linear on a very long run.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP_PATTERN = r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){11,}"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

PATTERNS = (
    Pattern("email", _EMAIL_PATTERN, hint="@"),
    Pattern("ip", _IP_PATTERN, hint=r"[0-9]\.[0-9]", is_valid=_is_valid_ipv4),
    Pattern(
        "card", _CARD_PATTERN, hint="(?:[0-9][ -]?){12}", is_valid=_is_valid_card_number
    ),
    Pattern(
        "phone",
        _PHONE_PATTERN,
        hint=r"\+[0-9]",
        is_valid=lambda match: 9 <= len(_digits(match)) <= 15,
    ),
)
NAME = "name"

# Forms of address in English, German, French, Spanish and Indonesian.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
    "Bapak",
    "Ibu",
)

_CAPITALIZED_WORD_PATTERN = regex.compile(r"\b\p{Lu}\p{Ll}+\b")
_TITLED_NAME_PATTERN = regex.compile(
    rf"\b(?:{'|'.join(TITLES)})\.? (\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?)\b"
)
_FAILED_KIND = "failed"
_PATTERN_KIND_IDS = {
    kind: number
    for number, kind in enumerate(
        [*(pattern.kind for pattern in PATTERNS), _FAILED_KIND], start=1
    )
}
# Log-odds before training: that a token is no entity, that a pattern is right about it, and that a repeat is alike.
_PRIOR_RARITY = 5.0
_PRIOR_TRUST = 40.0
_PRIOR_CONSISTENCY = 3.0
_BATCH_TEXTS, _LOST_FEATURES = 16, 0.3


@dataclass(frozen=True, eq=False)
class Tagger:
    """The random field, and the kind of span for each of its labels."""

    kinds: list[str]
    field: SkipChain

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        matches = find_spans(PATTERNS, texts, _FAILED_KIND)
        tokens = Tokens(texts)
        labels = self.field.beliefs(
            tokens.graph(tokens.labels(matches, _PATTERN_KIND_IDS))
        ).marginals.argmax(axis=0)
        return [
            with_further(
                [span for span in matched if span.kind != _FAILED_KIND], tagged
            )
            for matched, tagged in zip(matches, tokens.spans(labels, self.kinds))
        ]


def label_by_patterns(
    docs: DataFrame, text: ColumnOrName = "text", max_texts: int = 3000
) -> DataFrame:
    """Training data for a corpus that nobody has labelled: at most ``max_texts`` of its texts, with their ``spans``.

    The spans are the valid matches of the patterns, and all mentions of a word that follows a form of address.
    """

    def label(texts: pa.Array) -> pa.Array:
        return spans_to_arrow(
            list(
                map(
                    with_further,
                    find_spans(PATTERNS, texts),
                    map(_find_titled_names, texts.to_pylist()),
                )
            )
        )

    spans = chunked_udf(lambda: label, SPANS_TYPE)(F.col("text"))
    return sample_texts(docs, text, max_texts).withColumn("spans", spans)


def fit_tagger(
    labelled: DataFrame,
    max_texts: int = 400,
    max_length: int = 20_000,
    epochs: int = 4,
    seed: int = 0,
) -> Tagger:
    """Train on rows with a ``text`` and its ``spans``, of any kinds. Rows with nulls are ignored.

    Training reads at most ``max_texts`` texts of up to ``max_length`` characters, first those that have spans. The
    field is not told of the valid matches while it learns, so it has to know entities by their form and context.
    Without training data the tagger adds nothing to the patterns.
    """
    usable = (
        labelled.select("text", "spans").dropna().filter(F.length("text") <= max_length)
    )
    rows = (
        usable.orderBy(F.size("spans") == 0, F.xxhash64("text"))
        .limit(max_texts)
        .collect()
    )
    kinds = ["", *sorted({span.kind for row in rows for span in row.spans})]
    numbers = {kind: number for number, kind in enumerate(kinds)}

    random, batches = np.random.default_rng(seed), []
    for batch in batched(
        (rows[place] for place in random.permutation(len(rows))), _BATCH_TEXTS
    ):
        texts = pa.array([row.text for row in batch], pa.string())
        tokens = Tokens(texts)
        labels = tokens.labels([row.spans for row in batch], numbers)
        marks = tokens.labels(
            find_spans(PATTERNS, texts, _FAILED_KIND), _PATTERN_KIND_IDS
        )
        batches.append(
            (
                tokens.graph(
                    np.where(marks == _PATTERN_KIND_IDS[_FAILED_KIND], marks, 0)
                ),
                labels,
            )
        )
    steps = (
        (_apply_feature_dropout(graph, random), labels)
        for graph, labels in batches * epochs
    )
    return Tagger(kinds, _init_crf(kinds).fitted(steps))


def scan_personal_data(
    docs: DataFrame, tagger: Tagger, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``spans``, by start and then by source: the patterns ``email``, ``ip``, ``card``, ``phone``, then the field.

    The spans of the patterns always stay, and may overlap. A span of the field is added unless it lies within one of
    them. A token takes its likeliest label, and none on a tie. A null or empty text has no spans. Nothing is shuffled,
    and time and memory are linear in the length of a text.
    """
    kinds, potentials = tagger.kinds, docs.sparkSession.sparkContext.broadcast(
        vars(tagger.field)
    )

    def prepare() -> ChunkFunction:
        own = Tagger(kinds, SkipChain(**potentials.value))
        return lambda texts: spans_to_arrow(own.scan(texts))

    return docs.withColumn(
        "spans", chunked_udf(prepare, SPANS_TYPE)(sanitize_text(text))
    )


def _find_titled_names(text: str) -> list[Span]:
    names = {
        word
        for match in _TITLED_NAME_PATTERN.finditer(text)
        for word in match[1].split()
    }.difference(TITLES)
    return [
        Span(NAME, *match.span())
        for match in _CAPITALIZED_WORD_PATTERN.finditer(text if names else "")
        if match[0] in names
    ]


def _apply_feature_dropout(graph: Graph, random: np.random.Generator) -> Graph:
    """Some hashed features turned into unfamiliar ones, so that the field learns to do without any one clue."""
    is_lost = (graph.features < PATTERN_FEATURE_OFFSET) & (
        random.random(graph.features.shape) < _LOST_FEATURES
    )
    return replace(
        graph,
        features=np.where(
            is_lost,
            random.integers(PATTERN_FEATURE_OFFSET, size=is_lost.shape),
            graph.features,
        ),
    )


def _init_crf(kinds: list[str]) -> SkipChain:
    weights = np.zeros(
        (PATTERN_FEATURE_OFFSET + len(_PATTERN_KIND_IDS) + 1, len(kinds)), np.float32
    )
    (
        weights[PATTERN_FEATURE_OFFSET, 0],
        weights[PATTERN_FEATURE_OFFSET + _PATTERN_KIND_IDS[_FAILED_KIND], 0],
    ) = (_PRIOR_RARITY, _PRIOR_TRUST)
    for label, kind in enumerate(kinds):
        if kind in _PATTERN_KIND_IDS:
            weights[PATTERN_FEATURE_OFFSET + _PATTERN_KIND_IDS[kind], label] = (
                _PRIOR_TRUST
            )
    skip = np.diag([0] + [_PRIOR_CONSISTENCY] * (len(kinds) - 1)).astype(np.float32)
    return SkipChain(weights, np.zeros_like(skip), skip)
