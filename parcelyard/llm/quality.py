"""Quality rules for prose, in built-in functions only and without a shuffle of the texts.

A word is a run of characters other than ASCII white space. The rules hold for any language that puts spaces between
its words, and look for junk rather than for style.

Every row is judged by its whole text, so repeats get the same verdict and an empty table stays empty. Input columns
named like the measures are replaced, and all others pass through.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, pushdown_barrier
from parcelyard.llm.cascade import FilterRule, first_rejecting_rule, profile_rules
from parcelyard.llm.frames import bind_once, unique_column_name, sanitize_text

SAMPLE_ROWS = 2000

MIN_WORDS = 50
WINDOW_WORDS = 3
# Percent of the words, of the lines that hold a word, and of all characters of a text.
MAX_REPEATED_WORDS = 50
MAX_DUPLICATE_LINES = 50
MAX_SYMBOLS = 4
MAX_CAPITALS = 30
MAX_DIGITS_AND_PUNCTUATION = 40
MIN_SPACES = 4

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


def rejection_reason(
    docs: DataFrame, rules: Sequence[FilterRule], sample_rows: int = SAMPLE_ROWS
) -> Column:
    """For a row of ``docs``, the name of one rule that it fails, or null if it passes all.

    The rules are timed on about ``sample_rows`` rows and then run in order of rejection per cost, each only on the rows
    that are still in. The sample and the clock decide the order, and so which of several failed rules is named. They
    never decide whether a row passes.
    """
    return first_rejecting_rule(profile_rules(docs, rules, sample_rows).order(rules))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[FilterRule], sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows that no rule rejects, unchanged."""
    return docs.filter(rejection_reason(docs, rules, sample_rows).isNull())


def base_rules(n_words: Column, n_repeat_words: Column) -> list[FilterRule]:
    """Reject a text that is very short, as null and empty texts are, or that mostly repeats itself."""
    return [
        FilterRule("few_words", n_words < MIN_WORDS),
        FilterRule(
            "repeated_words", 100 * n_repeat_words > MAX_REPEATED_WORDS * n_words
        ),
    ]


def heuristic_rules(text: ColumnOrName = "text") -> list[FilterRule]:
    """Reject markup and menus, shouting, tables of numbers, lines of boilerplate, and text with broken spacing.

    A text that lies exactly on a limit passes.
    """
    text = sanitize_text(text)
    length = F.length(text).cast("long")
    spaces = length - F.length(F.replace(F.replace(text, F.lit(" ")), F.lit("\n")))
    repeats_lines = bind_once(
        _non_blank_lines(text),
        lambda lines: 100 * _count_duplicates(lines)
        > MAX_DUPLICATE_LINES * _count(lines),
    )
    return [
        FilterRule(
            "symbols", 100 * _count_characters(text, _SYMBOLS) > MAX_SYMBOLS * length
        ),
        FilterRule(
            "capitals", 100 * _count_characters(text, r"\p{Lu}") > MAX_CAPITALS * length
        ),
        FilterRule(
            "non_letters",
            100 * _count_characters(text, r"\p{N}\p{P}")
            > MAX_DIGITS_AND_PUNCTUATION * length,
        ),
        FilterRule("few_spaces", 100 * spaces < MIN_SPACES * length),
        FilterRule("duplicate_lines", repeats_lines),
    ]


def prose_rules(text: ColumnOrName = "text") -> list[FilterRule]:
    """The base rules and the junk rules, each working straight from the text."""
    words = _words(sanitize_text(text))
    return base_rules(
        _count(words), bind_once(words, _count_repeated_words)
    ) + heuristic_rules(text)


def with_quality_metrics(docs: DataFrame, text: ColumnOrName = "text") -> DataFrame:
    """Add five counts, which are 0 for a null or empty text and take n log n steps for a text of n words.

    - ``n_words``, and ``word_chars``: the code points in them.
    - ``n_symbols``: the characters among ``#*$%&|<>``.
    - ``n_dup_lines``: the lines that hold a word and equal an earlier line.
    - ``n_repeat_words``: the words within any window of three words that occurs more than once.
    """
    text, name = sanitize_text(text), unique_column_name(docs, "measures")

    def measures(words: Column) -> Column:
        return F.struct(
            _count(words).alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count_characters(text, _SYMBOLS).alias("n_symbols"),
            bind_once(_non_blank_lines(text), _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    measured = docs.withColumn(
        name, pushdown_barrier(bind_once(_words(text), measures))
    )
    fields = measured.schema[name].dataType.names
    return measured.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE}]+"), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _count_characters(text: Column, character_class: str) -> Column:
    return (
        F.length(text) - F.length(F.regexp_replace(text, f"[{character_class}]+", ""))
    ).cast("long")


def _count_duplicates(values: Column) -> Column:
    return _count(values) - _count(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows next to each other; the words that they cover are then counted once each.

    Numbers sort much faster than texts. So windows are first sorted by a hash, with their start in its low half, and
    only those that share a hash are compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + shift) for shift in range(WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start)

    def spelled(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    suspects = _filter_to_duplicate_keys(
        F.transform(starts, hashed), lambda number: F.shiftright(number, 32)
    )
    starts = F.transform(
        suspects, lambda number: number.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    repeats = _filter_to_duplicate_keys(
        F.transform(starts, spelled), lambda own: own.words
    )
    covered = F.flatten(
        F.transform(
            repeats, lambda own: F.sequence(own.start, own.start + WINDOW_WORDS - 1)
        )
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _count(F.array_distinct(covered))
    ).otherwise(0)


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values whose key another value has too. Values must sort by their key first."""

    def twins(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            return key(own).isin(
                key(F.get(ordered, place - 1)), key(F.get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return bind_once(F.sort_array(values), twins)
