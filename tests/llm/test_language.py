import math
from collections import Counter

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelyard.llm import language, queries
from tests.llm.corpus import (
    documents,
    create_df,
    collect_column_in_id_order,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
NGRAMS = language.NgramHasher(bucket_bits=20)
EXAMPLES = [
    ("the cat and the hat", "en"),
    ("that is the thing", "en"),
    ("der Bär und die Tür", "de"),
]


def count_reference_ngrams(text):
    normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = add_conflicting_columns(
        create_df(spark, LABELLED_SCHEMA, [*EXAMPLES, ("unlabelled", None)])
    )
    return language.fit_language_model(labelled_df, ngrams=NGRAMS)


@given(st.lists(st.text("abÄ東 .1\n", max_size=12), min_size=1, max_size=4))
@settings(deadline=None, derandomize=True)
def test_hashed_ngram_counts_match_reference_per_text(texts):
    offsets, _, counts = NGRAMS.counts(pa.array(texts))
    actual = [sorted(counts[start:end]) for start, end in zip(offsets, offsets[1:])]
    assert actual == [sorted(count_reference_ngrams(text).values()) for text in texts]


def test_score_equals_naive_bayes_posterior(spark, model):
    counts = {
        lang: sum(
            (count_reference_ngrams(text) for text, label in EXAMPLES if label == lang),
            Counter(),
        )
        for lang in ("de", "en")
    }
    vocabulary = counts["de"] | counts["en"]

    def compute_joint_probability(lang, prior):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        return prior * math.prod(
            (counts[lang][ngram] + 0.1) / total
            for ngram in count_reference_ngrams("tie").elements()
            if ngram in vocabulary
        )

    joint_probs = compute_joint_probability("de", 1 / 3), compute_joint_probability(
        "en", 2 / 3
    )
    row = language.identify_languages(documents(spark, ["tie"]), model).first()
    assert row.score == pytest.approx(max(joint_probs) / sum(joint_probs), rel=1e-5)


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    cases = {
        None: "und",
        "": "und",
        "12 ?! ²": "und",
        "THE": "en",
        "the " * 50_000 + "die Tür " * 100_000: "de",
    }
    predictions_df = language.identify_languages(documents(spark, cases), model)
    assert collect_column_in_id_order(predictions_df, "lang_pred") == list(
        cases.values()
    )
    assert collect_column_in_id_order(predictions_df, "score")[:3] == [0, 0, 0]
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    for rows, expected in (
        ([("x", "b"), ("x", "a"), (None, "a"), (None, "b")], ("a", 0.5)),
        ([], ("und", 0)),
    ):
        model = language.fit_language_model(create_df(spark, LABELLED_SCHEMA, rows))
        row = language.identify_languages(documents(spark, ["x"]), model).first()
        assert (row.lang_pred, row.score) == expected


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.fit_language_model(
            create_df(spark, LABELLED_SCHEMA, EXAMPLES), max_languages=1
        )


def test_held_out_accuracy(spark, warehouse):
    predictions_df = queries.document_languages(spark, warehouse).join(
        queries.read_corpus_table(spark, warehouse), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
