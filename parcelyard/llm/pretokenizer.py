r"""Pre-tokenization for byte-level BPE, using vectorized array operations instead of a regex engine.

The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. With two characters of
lookahead encoded in each character class, a small finite automaton finds its matches without backtracking. Each
character then defines a state transition function. Function composition is associative, so a prefix scan yields the
state at every character in a logarithmic number of array passes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelyard.llm.batches import map_codepoints, flatten_bytes, flatten_codepoints

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. _LAST_* marks whitespace just before another class, and _APOSTROPHE_n the start of an n-letter
# contraction. The class of the first character in each text is offset by _NUM_CLASSES.
_NUM_CLASSES = 8
(
    _LETTER,
    _NUMBER,
    _OTHER,
    _WHITE,
    _LAST_SPACE,
    _LAST_WHITE,
    _APOSTROPHE_1,
    _APOSTROPHE_2,
) = range(_NUM_CLASSES)

_NUM_STATES = 8
_ENDED, _LETTERS, _NUMBERS, _OTHERS, _WHITES, _AFTER_SPACE, _ONE_MORE, _TWO_MORE = (
    range(_NUM_STATES)
)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character of ``char_class``, and whether that character starts a new slice."""
    if char_class >= _NUM_CLASSES:
        return _transition(_ENDED, char_class - _NUM_CLASSES)
    if state in (_TWO_MORE, _ONE_MORE):
        return (_ONE_MORE if state == _TWO_MORE else _ENDED), False
    if char_class in (_APOSTROPHE_1, _APOSTROPHE_2):
        if state in (_OTHERS, _AFTER_SPACE):
            return _OTHERS, False
        return (_ONE_MORE if char_class == _APOSTROPHE_1 else _TWO_MORE), True
    if char_class == _WHITE:
        return _WHITES, state != _WHITES
    if char_class in (_LAST_SPACE, _LAST_WHITE):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _ENDED), True
    run_state = {_LETTER: _LETTERS, _NUMBER: _NUMBERS, _OTHER: _OTHERS}[char_class]
    return run_state, state not in (run_state, _AFTER_SPACE)


class Pretokenizer:
    """Pre-tokenizer that enumerates the few reachable transition functions so composition is a table lookup."""

    def __init__(self) -> None:
        transitions = np.array(
            [
                [_transition(state, char_class) for state in range(_NUM_STATES)]
                for char_class in range(2 * _NUM_CLASSES)
            ]
        )
        class_functions = list(map(tuple, transitions[..., 0].tolist()))
        functions = list(dict.fromkeys(class_functions))
        for function in functions:
            functions.extend(
                {
                    _compose_transitions(function, step) for step in class_functions
                }.difference(functions)
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        self._function_of_class = np.array(
            [function_ids[function] for function in class_functions], np.uint16
        )
        self._composed = np.array(
            [
                [function_ids[_compose_transitions(f, g)] for g in functions]
                for f in functions
            ],
            np.uint16,
        )
        self._end_state = np.array(
            [function[_ENDED] for function in functions], np.uint8
        )
        self._starts_slice = transitions[..., 1].astype(bool)

    def slice_bounds(self, texts: pa.Array) -> np.ndarray:
        """Return match boundaries as offsets into the concatenated UTF-8 bytes of ``texts``. Matches are contiguous."""
        data, _ = flatten_bytes(texts)
        classes = _classify(*flatten_codepoints(texts))
        next_states = self._end_state.take(
            self._scan(self._function_of_class.take(classes))
        )
        is_slice_start = self._starts_slice.take(
            classes * _NUM_STATES + np.roll(next_states, 1)
        )
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        return np.append(char_offsets.compress(is_slice_start), len(data))

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill the even indices."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _classify(codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = map_codepoints(codepoints, _base_character_classes)
    is_text_start = np.zeros(len(codepoints) + 1, bool)
    is_text_start[offsets] = True

    is_whitespace = classes == _WHITE
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[whitespace_ends] = np.where(
        codepoints[whitespace_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
    )

    apostrophes = np.flatnonzero(codepoints == ord("'"))
    for suffix in CONTRACTIONS:
        candidates = apostrophes
        for lookahead, letter in enumerate(suffix, start=1):
            candidates = candidates[~is_text_start[candidates + lookahead]]
            candidates = candidates[codepoints[candidates + lookahead] == ord(letter)]
        classes[candidates] = _APOSTROPHE_1 if len(suffix) == 1 else _APOSTROPHE_2

    classes[is_text_start[:-1]] += _NUM_CLASSES
    return classes


def _base_character_classes(characters: pa.Array) -> np.ndarray:
    is_whitespace = pc.match_substring_regex(characters, r"[\x09-\x0D\x85\pZ]")
    masks = [
        np.asarray(mask)
        for mask in (
            pc.utf8_is_alpha(characters),
            pc.utf8_is_numeric(characters),
            is_whitespace,
        )
    ]
    return np.select(masks, [_LETTER, _NUMBER, _WHITE], _OTHER).astype(np.uint8)
