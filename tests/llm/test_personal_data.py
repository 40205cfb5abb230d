"""Tests for personal data detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelyard.llm import personal_data, queries, skip_chain
from parcelyard.llm.skip_chain import Graph, SkipChain
from parcelyard.llm.spans import find_spans
from parcelyard.llm.token_graph import Tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_column_in_id_order,
    generate_text,
)

FRAGMENTS = [
    "a",
    "é",
    "@",
    "x.y",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1.2",
    "255.",
    "256.",
    "0042.",
    "4242",
    "424242424242",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def story(seed):
    """Return (text, person) for a random person and town, each repeated in random order without context cues."""
    rng = random.Random(seed)
    person, town = (
        "".join(rng.choices("bdfgklmnprstaeiou", k=7)).title() for _ in range(2)
    )
    first, second = rng.sample([person, town], 2)
    filler = generate_text(30, seed)
    return (
        f"we met Dr {person} near {town} today {filler} then {first} was named and then {second} was named",
        person,
    )


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [f"{story(seed)[0]} call +1 (555) 010-{seed:04} now" for seed in range(300)]
    return personal_data.fit_tagger(
        personal_data.label_by_patterns(documents(spark, [*texts, None, ""]))
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
@settings(max_examples=600, deadline=None)
def test_patterns_match_reference_detectors(text):
    assert [
        span[:3] for span in find_spans(personal_data.PATTERNS, pa.array([text]))[0]
    ] == plain_spans(text)


def test_failed_matches_are_not_retried_and_adjacent_matches_are_found():
    texts = [
        "1256.1.1.1",
        "999.1.2.3.4",
        "1 4242 4242 4242 4242",
        "+12345678",
        "+123456789",
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4@b.c"]
    spans_per_text = find_spans(personal_data.PATTERNS, pa.array(texts))
    assert [[span[:3] for span in spans] for spans in spans_per_text] == list(
        map(plain_spans, texts)
    )


@pytest.mark.parametrize(
    "chained, tolerance", [([1, 0, 1, 1], 1e-5), ([1, 1, 1, 1], 0.03)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph(chained, tolerance):
    rng = np.random.default_rng(1)
    crf = SkipChain(
        *(
            rng.normal(0, 0.7, (num_rows, 3)).astype(np.float32)
            for num_rows in (5, 3, 3)
        )
    )
    exact = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        transition_score = sum(
            crf.chain[labels[i], labels[i + 1]] for i in range(4) if chained[i]
        )
        exact[labels, range(5)] += np.exp(
            crf.weights[range(5), labels].sum()
            + transition_score
            + crf.skip[labels[::4]]
        )
    graph = Graph(
        np.arange(5)[None], np.array(chained, bool), np.array([0]), np.array([4])
    )
    assert crf.beliefs(graph).marginals == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_skip_edges_connect_similar_tokens_within_text():
    tokens = Tokens(pa.array(["Ana saw 555-01 and ANA saw 555.01, Ana", "Ana"]))
    graph = tokens.graph(np.zeros(len(tokens), int))
    assert sorted(zip(graph.earlier, graph.later)) == [(0, 4), (2, 6), (4, 7)]
    assert graph.chained.tolist() == [True] * 7 + [False]


def test_skip_edges_propagate_name_label_to_ambiguous_mentions_in_unseen_texts(tagger):
    texts, people = zip(*map(story, range(1000, 1100)))

    def count_correct(model):
        scanned = zip(texts, model.scan(pa.array(texts)))
        predicted_names = [
            [text[span.start : span.end] for span in spans] for text, spans in scanned
        ]
        return sum(
            names == [person, person] for names, person in zip(predicted_names, people)
        )

    assert count_correct(tagger) >= 95
    assert (
        count_correct(
            replace(tagger, field=replace(tagger.field, skip=0 * tagger.field.skip))
        )
        <= 50
    )


@pytest.mark.parametrize("repeats, place", [(50, 0), (50, 25), (50, 50), (2000, 0)])
def test_one_unambiguous_mention_determines_label_of_all_repeats(
    tagger, repeats, place
):
    ambiguous_mentions = [
        f"{generate_text(8, seed)} then Rahma was named and" for seed in range(repeats)
    ]

    def count_tagged_mentions(unambiguous_mention):
        text = " ".join(
            [
                *ambiguous_mentions[:place],
                unambiguous_mention,
                *ambiguous_mentions[place:],
            ]
        )
        return sum(
            text[span.start : span.end] == "Rahma"
            for span in tagger.scan(pa.array([text]))[0]
        )

    assert count_tagged_mentions("we met Dr Rahma near Bogor today") == repeats + 1
    assert count_tagged_mentions("we met Dr Sari near Rahma today") == 0


@pytest.mark.parametrize("place", [0, 25, 50])
def test_skip_edge_evidence_does_not_decay_with_distance(place):
    weights = np.float32([[0, -4], [0, 20]])
    skip = np.float32([[0, -3], [-3, 3]])
    crf = SkipChain(weights, 0 * skip, skip)
    positions = np.arange(51)

    def compute_marginals(is_unambiguous):
        graph = Graph(
            is_unambiguous[None].astype(int),
            np.zeros(50, bool),
            positions[:-1],
            positions[1:],
        )
        return crf.beliefs(graph).marginals[1]

    assert np.delete(compute_marginals(positions == place), place) == pytest.approx(
        1 / (1 + np.exp(-2)), abs=1e-4
    )
    assert compute_marginals(positions < 0).max() < 0.01


def test_messages_propagate_across_entire_text():
    weights = np.float32([[0, 0], [0, 20]])
    chain = np.float32([[3, -3], [-3, 3]])
    no_edges = np.zeros(0, int)
    graph = Graph(np.array([[1] + [0] * 99]), np.ones(99, bool), no_edges, no_edges)
    exact = (1 + np.tanh(3) ** np.arange(100)) / 2
    assert SkipChain(weights, chain, 0 * chain).beliefs(graph).marginals[
        1
    ] == pytest.approx(exact, abs=1e-4)


@pytest.mark.parametrize("step", [1, -1])
def test_dense_and_sparse_message_updates_match(step):
    rng = np.random.default_rng(2)
    edge_potentials, node_potentials, messages = (
        rng.uniform(0.1, 1, (3, n)).astype(np.float32) for n in (3, 20_000, 20_000)
    )
    senders = np.flatnonzero(rng.random(19_999) < 0.99) + (step < 0)
    expected = messages.copy()
    for _ in range(2):
        changed = skip_chain._update_messages_dense(
            edge_potentials, node_potentials, messages, senders, step
        )
        assert (
            changed.tolist()
            == skip_chain._update_messages_sparse(
                edge_potentials, node_potentials, expected, senders, step
            ).tolist()
        )
        np.testing.assert_allclose(messages, expected, rtol=1e-6)


def test_converged_text_is_skipped_in_later_iterations():
    weights = np.float32([[0, 1], [0, -25]])
    coupling = np.float32([[1, -1], [-1, 1]])
    crf = SkipChain(weights, coupling, coupling)
    positions = np.arange(1003)
    earlier = np.append(0, positions[3:-1])
    later = np.append(2, positions[4:])
    single_beliefs = crf.beliefs(
        Graph(np.zeros((1, 3), int), np.ones(2, bool), earlier[:1], later[:1])
    )
    with patch.object(
        skip_chain, "_partners", wraps=skip_chain._partners
    ) as partners_spy:
        batch_beliefs = crf.beliefs(
            Graph(
                (positions > 2)[None].astype(int), positions[:-1] != 2, earlier, later
            )
        )
    mention_counts = [len(call.args[1]) for call in partners_spy.call_args_list]
    assert mention_counts[:2] == [1002, 1002] and set(mention_counts[2:]) == {2}
    assert batch_beliefs.marginals[:, :3] == pytest.approx(single_beliefs.marginals)


def test_null_empty_and_duplicate_texts_do_not_affect_other_rows_in_batch(
    spark, tagger
):
    texts = [story(1000)[0], None, "", story(1000)[0], "Ana", story(1001)[0]]
    batch_spans = collect_column_in_id_order(
        personal_data.scan_personal_data(documents(spark, texts).coalesce(1), tagger),
        "spans",
    )
    individual_spans = [tagger.scan(pa.array([text or ""]))[0] for text in texts]
    assert [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in batch_spans
    ] == [[span[:3] for span in spans] for spans in individual_spans]
    assert list(map(bool, batch_spans[:4])) == [True, False, False, True]


def test_crf_detects_phone_number_missed_by_pattern(tagger):
    assert tagger.scan(pa.array(["call (555) 010-9876 now"])) == [
        [("phone", 6, 19, False)]
    ]


def test_edge_case_texts_have_no_spans_and_long_runs_are_fully_scanned(spark, tagger):
    long_runs = f"{'x' * 300_000} {'7' * 300_000} {'0' * 5000}1.2.3.4 a@b.c"
    spans = collect_column_in_id_order(
        personal_data.scan_personal_data(
            documents(spark, [*EDGE_CASE_TEXTS, long_runs]), tagger
        ),
        "spans",
    )
    assert not any(spans[:4]) and not any(spans[6:-1])
    assert [span["kind"] for span in spans[-1] if span["by_pattern"]] == ["ip", "email"]


def test_tagger_fit_on_empty_corpus_returns_only_pattern_matches(spark):
    tagger = personal_data.fit_tagger(
        personal_data.label_by_patterns(documents(spark, []))
    )
    assert tagger.scan(pa.array(["Dr Ana a@b.c"])) == [[("email", 7, 12, True)]]
    assert tagger.scan(pa.array(["", "?"])) == [[], []]
    assert (
        personal_data.scan_personal_data(documents(spark, []), tagger).collect() == []
    )


def test_query_reports_reference_spans_and_does_not_flag_clean_texts(spark, warehouse):
    findings_df = queries.personal_data_findings(spark, warehouse)
    for row in findings_df.join(
        queries.read_corpus_table(spark, warehouse), "doc_id"
    ).collect():
        expected = [":".join(map(str, span)) for span in plain_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(",")) and (
            expected or not row.spans
        )
