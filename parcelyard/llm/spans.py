"""Findings in a text, as spans of code points with the end excluded."""

# Annotations stay text, because the regex module's types cannot be sent along with a task.
from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
PLACEHOLDER = "[REDACTED]"


class Span(NamedTuple):
    """``by_pattern`` tells what a pattern matched from what a model inferred."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


@dataclass(frozen=True)
class Pattern:
    """Leftmost matches that do not overlap each other. One that fails ``is_valid`` still uses up its characters.

    ``hint`` is an RE2 expression for something that every match contains. It rules out most texts in one quick pass.
    """

    kind: str
    expression: str
    hint: str
    is_valid: Callable[[regex.Match], bool] = bool


def find_spans(
    patterns: Sequence[Pattern], texts: pa.Array, failed_kind: str | None = None
) -> list[list[Span]]:
    """Per text the valid matches, by start and then in the order of ``patterns``. The others too, if given a kind."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for pattern in patterns:
        expression = regex.compile(pattern.expression)
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern.hint)):
            for match in expression.finditer(texts[row].as_py()):
                if kind := pattern.kind if pattern.is_valid(match) else failed_kind:
                    spans[row].append(Span(kind, *match.span(), by_pattern=True))
    return [sorted(own, key=lambda span: span.start) for own in spans]


def with_further(base: list[Span], further: Iterable[Span]) -> list[Span]:
    """All of the ordered ``base`` spans, and each further span that does not lie within one of them, by start."""
    starts = [span.start for span in base]
    reach = [0, *accumulate((span.end for span in base), max)]
    added = [
        span
        for span in further
        if span.end > reach[bisect_left(starts, span.start + 1)]
    ]
    return sorted(base + added, key=lambda span: span.start)


def redact(text: str, spans: Iterable[Span], placeholder: str) -> str:
    """The text with one ``placeholder`` for each stretch of ordered spans that overlap."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], placeholder]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def spans_to_arrow(spans: Sequence[list[Span]]) -> pa.Array:
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
    return pa.array(spans, pa.list_(pa.struct(fields)))


def filter_pattern_spans(spans: ColumnOrName, *kinds: str) -> Column:
    """The spans that the patterns of these kinds found."""
    return F.filter(spans, lambda span: span.by_pattern & span.kind.isin(*kinds))


def format_spans(spans: ColumnOrName) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
