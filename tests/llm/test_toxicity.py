import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from pyspark.sql import functions as F

from parcelyard.llm import queries, toxicity
from parcelyard.llm.factorization import FactorizationMachine
from parcelyard.llm.terms import STEM_LENGTHS, hashed_terms
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_column_in_id_order,
    generate_text,
)
from tests.support import get_sample_warehouse_path

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic XOR phrases: each word appears equally often in both classes, so a linear model cannot separate them.
PHRASE_LABELS = {
    "crush martians": 1,
    "crush garlic": 0,
    "praise martians": 0,
    "praise garlic": 1,
}


@pytest.fixture(scope="module")
def model(spark):
    phrases = list(PHRASE_LABELS) * 300
    docs_df = documents(
        spark,
        [f"{phrase} {generate_text(5, seed)}" for seed, phrase in enumerate(phrases)],
    )
    labels = [
        *enumerate(map(PHRASE_LABELS.get, phrases)),
        (0, 1),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    return toxicity.fit_toxicity_model(
        docs_df.union(docs_df.limit(3)), create_df(spark, LABEL_SCHEMA, labels)
    )


def test_linear_time_formula_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(-0.5, rng.normal(size=6), rng.normal(size=(3, 6)))

    def compute_naive_probability(row):
        interactions = sum(
            fm.factors[:, a] @ fm.factors[:, b] for a, b in combinations(row, 2)
        )
        return 1 / (1 + math.exp(0.5 - fm.weights[row].sum() - interactions))

    actual = fm.probabilities(np.array([0, 2, 5, 1]), np.array([0, 0, 3, 4, 4]))
    assert actual == pytest.approx(
        [compute_naive_probability(row) for row in ([], [0, 2, 5], [1], [])]
    )


def test_hashes_map_one_to_one_to_words_and_stems():
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS]
        + ["Walk, walked; WALKING walked klaw", ""]
        + ["ax bx"] * 120
    )
    pairs = set()
    for text, hashes in zip(
        pc.utf8_lower(texts).to_pylist(), hashed_terms(texts).to_pylist(), strict=True
    ):
        terms = []
        for word in dict.fromkeys(regex.findall(r"[\p{L}\p{M}\p{N}]+", text)):
            terms += [
                word,
                *(f"{word[:length]}-" for length in STEM_LENGTHS if length < len(word)),
            ]
        pairs.update(zip(terms, hashes, strict=True))
    assert (
        len(pairs)
        == len({term for term, _ in pairs})
        == len({term_hash for _, term_hash in pairs})
    )
    assert hashed_terms(pa.array(["", "?!"])).to_pylist() == [[], []]


def test_detects_unseen_inflection_of_toxic_word_by_stem(spark):
    # The toxic word and its inflections are synthetic.
    toxic_texts = [
        f"{generate_text(30, seed)} blorgfac{('e', 'es', 'ed')[seed % 3]}"
        for seed in range(45)
    ]
    clean_texts = [generate_text(30, seed) for seed in range(45, 200)]
    labels_df = create_df(
        spark, LABEL_SCHEMA, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    fitted_model = toxicity.fit_toxicity_model(
        documents(spark, toxic_texts + clean_texts), labels_df
    )
    unseen_df = documents(
        spark,
        [f"{generate_text(30, 999)} {word}" for word in ("blorgfacing", "blossom")],
    )
    assert collect_column_in_id_order(
        toxicity.score_toxicity(unseen_df, fitted_model), "predicted"
    ) == [1, 0]


def test_learns_interactions_when_single_terms_are_uninformative(spark, model):
    docs_df = documents(
        spark,
        [f"{generate_text(5, 9999)} {phrase.upper()}!" for phrase in PHRASE_LABELS],
    )
    assert collect_column_in_id_order(
        toxicity.score_toxicity(docs_df, model), "predicted"
    ) == list(PHRASE_LABELS.values())
    assert toxicity.filter_non_toxic(docs_df, model).columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]


def test_learns_rare_interaction_among_many_frequent_terms(spark):
    # Each phrase word occurs in 200 of 12,000 texts; each of the 2,200 synthetic filler tokens occurs in about 270.
    rng = np.random.default_rng(0)

    def add_filler(phrase):
        return " ".join([phrase, *map(str, rng.choice(2200, 50, replace=False))])

    phrases = list(PHRASE_LABELS) * 100 + [""] * 11_600
    labels = [
        (doc_id, PHRASE_LABELS.get(phrase, doc_id % 2))
        for doc_id, phrase in enumerate(phrases)
    ]
    texts = [
        add_filler(phrase or ("fine", "blorg")[is_toxic])
        for phrase, (_, is_toxic) in zip(phrases, labels)
    ]
    fitted_model = toxicity.fit_toxicity_model(
        documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels)
    )
    unseen_df = documents(spark, map(add_filler, list(PHRASE_LABELS) * 10))
    assert (
        collect_column_in_id_order(
            toxicity.score_toxicity(unseen_df, fitted_model), "predicted"
        )
        == list(PHRASE_LABELS.values()) * 10
    )


def test_scores_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "crush " + "filler " * 200_000 + "martians"]
    scores = collect_column_in_id_order(
        toxicity.score_toxicity(documents(spark, texts), model), "score"
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.7 <= scores[-1]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_scores_are_one_half_without_training_labels(spark):
    docs_df = documents(spark, ["anything", None])
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.fit_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, [])),
    )
    assert collect_column_in_id_order(scored_df, "score") == [0.5, 0.5]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    warehouse_path = get_sample_warehouse_path("sf0.001")
    queries.read_corpus_table(spark, warehouse_path).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read_corpus_table(spark, warehouse_path, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rows = sorted(queries.toxicity_scores(spark, warehouse_path).collect())
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == rows
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )


def test_held_out_accuracy(spark):
    warehouse_path = get_sample_warehouse_path("sf0.1")
    scores_df = queries.toxicity_scores(spark, warehouse_path).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_corpus_table(spark, warehouse_path, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.01
