"""Extract hashed terms from texts: distinct words, plus prefix stems that match a word's inflected forms.

A word is a run of letters and digits in the lower-cased text. Its stems are its prefixes of 4 to 7 characters that are
shorter than the word itself. This needs no dictionary, so it works for any language that inflects with suffixes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelyard.llm.batches import (
    sizes_to_offsets,
    map_codepoints,
    flatten_codepoints,
    pad_texts,
    find_true_runs,
)

STEM_LENGTHS = (4, 5, 6, 7)

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CODEPOINT_BITS = 21


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return the 64-bit hashes of each text's distinct words and their stems. A stem appears once per word that has it.

    Each hash sums the hashes of (position, character) pairs, so a single prefix sum covers all words and stems.
    """
    codepoints, text_offsets = flatten_codepoints(
        pad_texts(pc.utf8_lower(texts), "", " ")
    )
    in_word = map_codepoints(
        codepoints, partial(pc.match_substring_regex, pattern=r"[\pL\pM\pN]")
    )
    starts, ends = find_true_runs(in_word).T
    lengths = ends - starts
    rows = np.searchsorted(text_offsets, starts, side="right") - 1

    word_offsets = sizes_to_offsets(lengths)[:-1]
    positions = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)
    prefix_sums = sizes_to_offsets(
        _mix_hash(positions << _CODEPOINT_BITS | codepoints[in_word])
    )
    words = _mix_hash(prefix_sums[word_offsets + lengths] - prefix_sums[word_offsets])

    unique_idx = np.sort(np.unique(words + rows, return_index=True)[1])
    word_offsets = word_offsets[unique_idx, None]
    lengths = lengths[unique_idx, None]
    stems = (
        prefix_sums[word_offsets + np.minimum(lengths, STEM_LENGTHS)]
        - prefix_sums[word_offsets]
    )
    term_mask = lengths > (0, *STEM_LENGTHS)
    offsets = sizes_to_offsets(term_mask.sum(axis=1))[
        np.searchsorted(rows[unique_idx], np.arange(len(texts) + 1))
    ]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.column_stack([words[unique_idx], stems])[term_mask]
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64)
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> 32
    return values.view(np.int64)
