"""Vectorized tokenization, feature extraction and graph construction for the entity tagger."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelyard.llm.batches import (
    sizes_to_offsets,
    map_codepoints,
    flatten_codepoints,
    pad_texts,
    find_true_runs,
    segment_sum,
)
from parcelyard.llm.skip_chain import Graph
from parcelyard.llm.spans import Span

FEATURE_BITS = 16
# A token's pattern label is not hashed. Its feature index is this offset plus the label.
PATTERN_FEATURE_OFFSET = 1 << FEATURE_BITS

_CONNECTORS = "._%+@-"
_CAPITAL, _SMALL, _DIGIT = (np.uint32(ord(shape)) for shape in "Aa0")
# An odd number with well-mixed bits: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Tokens:
    """The tokens of a batch of texts: alphanumeric runs, optionally joined by single characters from ``._%+@-``.

    An address or a dotted number is thus one token, and the punctuation around it is context.
    """

    def __init__(self, texts: pa.Array):
        codepoints, offsets = flatten_codepoints(pad_texts(texts, "", "\n"))
        shapes = map_codepoints(codepoints, _character_shapes)
        is_alnum = (shapes == _SMALL) | (shapes == _CAPITAL) | (shapes == _DIGIT)
        is_connector = np.logical_or.reduce(
            [shapes == ord(connector) for connector in _CONNECTORS]
        )
        in_token = is_alnum | is_connector & np.roll(is_alnum, 1) & np.roll(
            is_alnum, -1
        )
        self._starts, self._ends = find_true_runs(in_token).T.copy()
        self._text_starts = offsets[:-1]
        self._texts = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self._starts, offsets))
        )

        # Normalize tokens to words by lower-casing and dropping connectors, so "555-0100" matches "555.0100".
        positions, word_offsets = self._select(is_alnum)
        self._words = _hash_segments(
            map_codepoints(codepoints[positions], _lowercase_codepoints), word_offsets
        )
        self._digits = np.diff(self._select(shapes == _DIGIT)[1])
        # An outline is the word shape, with runs of the same character class collapsed: "Ann.Lee7" becomes "Aa.Aa0".
        positions, shape_offsets = self._select(
            in_token & (shapes != np.roll(shapes, 1))
        )
        self._outlines = _hash_segments(shapes[positions], shape_offsets)
        self._stands_out = (shapes[self._starts] != _SMALL) | (
            np.diff(shape_offsets) > 1
        )
        self._before, self._after = shapes[self._starts - 1], shapes[self._ends]

    def __len__(self) -> int:
        return len(self._starts)

    def labels(
        self, spans: Sequence[Sequence[Span]], kind_to_label: Mapping[str, int]
    ) -> np.ndarray:
        """Return each token's label id, taken from the first span in its text that overlaps it, or 0 if none does."""
        labels = np.zeros(len(self), np.intp)
        for offset, text_spans in zip(self._text_starts.tolist(), spans):
            for span in reversed(text_spans):
                first = self._ends.searchsorted(offset + span.start, side="right")
                labels[first : self._starts.searchsorted(offset + span.end)] = (
                    kind_to_label[span.kind]
                )
        return labels

    def spans(self, labels: np.ndarray, kinds: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans, one per run of consecutive tokens with the same non-zero label."""
        continues_run = (labels[1:] == labels[:-1]) & (
            self._texts[1:] == self._texts[:-1]
        )
        run_starts = np.flatnonzero((labels > 0) & np.append(True, ~continues_run))
        run_ends = np.flatnonzero((labels > 0) & np.append(~continues_run, True))
        spans: list[list[Span]] = [[] for _ in self._text_starts]
        for first, last, text_idx in zip(run_starts, run_ends, self._texts[run_starts]):
            start, end = (
                int(pos - self._text_starts[text_idx])
                for pos in (self._starts[first], self._ends[last])
            )
            spans[text_idx].append(Span(kinds[labels[first]], start, end))
        return spans

    def graph(self, pattern_labels: np.ndarray) -> Graph:
        """Build the CRF graph over these tokens. ``pattern_labels`` encodes known matches as a small integer per token.

        Each token that is not a plain lower-case word is linked to the previous such token with the same word. The CRF
        connects all linked tokens to a single hub, so a word that occurs n times needs O(n) skip edges, not O(n^2).
        """
        chained = self._texts[1:] == self._texts[:-1]

        def lag(values: np.ndarray) -> np.ndarray:
            return np.roll(values, 1) * np.append(False, chained)

        def lead(values: np.ndarray) -> np.ndarray:
            return np.roll(values, -1) * np.append(chained, False)

        templates = [
            [self._words],
            [self._outlines],
            [self._outlines, np.minimum(self._digits, 20)],
            [self._outlines, self._before, self._after],
            [self._outlines, lag(self._words)],
            [self._outlines, lead(self._words)],
            [self._outlines, lag(self._outlines), lag(self._after)],
            [self._outlines, lead(self._outlines), lead(self._before)],
        ]
        features = [
            _hash_feature(template_id, parts)
            for template_id, parts in enumerate(templates, start=1)
        ]

        mentions = np.flatnonzero(self._stands_out)
        keys = self._texts[mentions] << 32 | self._words[mentions]
        order = np.argsort(keys, kind="stable")
        mentions = mentions[order]
        is_repeat = np.diff(keys[order]) == 0
        return Graph(
            np.array([*features, PATTERN_FEATURE_OFFSET + pattern_labels]),
            chained,
            mentions[:-1][is_repeat],
            mentions[1:][is_repeat],
        )

    def _select(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions selected by ``mask``, which must all lie within tokens, and their per-token offsets."""
        counts = np.add.reduceat(mask, self._starts, dtype=np.int32)
        return np.flatnonzero(mask), sizes_to_offsets(counts)


def _character_shapes(characters: pa.Array) -> np.ndarray:
    """Map upper-case letters to ``A``, other letters to ``a`` and digits to ``0``; leave other characters unchanged."""
    is_letter = pc.match_substring_regex(characters, r"[\pL\pM]")
    masks = [
        np.asarray(mask)
        for mask in (
            pc.utf8_is_upper(characters),
            is_letter,
            pc.utf8_is_numeric(characters),
        )
    ]
    return np.select(
        masks, [_CAPITAL, _SMALL, _DIGIT], flatten_codepoints(characters)[0]
    )


def _lowercase_codepoints(characters: pa.Array) -> np.ndarray:
    return flatten_codepoints(pc.utf8_lower(characters))[0]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 15) * _HASH_MULTIPLIER


def _hash_segments(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each segment by summing the hashes of its (character, position within segment) pairs."""
    positions = np.arange(len(characters), dtype=np.uint32) - np.repeat(
        offsets[:-1].astype(np.uint32), np.diff(offsets)
    )
    return segment_sum(_mix_hash(_mix_hash(characters) + positions), offsets)


def _hash_feature(template_id: int, parts: list[np.ndarray]) -> np.ndarray:
    hashed = np.uint32(template_id << 24)
    for part in parts:
        hashed = _mix_hash(hashed + part.astype(np.uint32, copy=False))
    return hashed >> 32 - FEATURE_BITS
