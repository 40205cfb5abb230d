import random
import re
from collections import Counter
from itertools import combinations

import pytest

from parcelyard.llm import queries, url_filter
from parcelyard.llm.url_filter import ListRule
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "url string, is_blocked boolean"


@pytest.fixture(scope="module")
def mined(spark):
    """Mine rules from synthetic URLs that are blocked when they have both "free" in the host and "prize" in the path."""
    rows = [
        ("http://free.test/prize", True),
        ("http://free.test/book", False),
        ("http://shop.test/prize", False),
    ]
    return url_filter.mine_rules(
        create_df(
            spark, LABELLED_SCHEMA, rows * 6 + [(None, True), ("http://x/", None)]
        ),
        "is_blocked",
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?q=/": ("example.net", "", None, None),
        "http://internet/": ("internet", "/", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "a/b://É.org/fr/x\ny#z://net/": ("É.org", "/fr/x\ny", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    verdicts_df = url_filter.with_list_verdicts(
        create_df(spark, "url string", zip(cases)), queries.URL_LISTS
    )
    assert_rows_equal(
        verdicts_df, [(url, *expected) for url, expected in cases.items()]
    )


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [ListRule("allow", "b.c", "/"), ListRule("block", "c", "/xy")]
    assert (
        url_filter.with_list_verdicts(
            create_df(spark, "url string", [("h://b.c/xy",)]), rules
        )
        .first()
        .rule
        == "c/xy"
    )


def test_mined_rule_blocks_only_when_all_tokens_match_and_no_list_rule_applies(
    spark, mined
):
    cases = [
        ("https://get.FREE.org/a/prize.html", "block", "host:free path:prize"),
        ("https://get.FREE.org/a/prize.html", "block", "host:free path:prize"),
        (
            "https://free.org/" + "word/" * 50_000 + "prize",
            "block",
            "host:free path:prize",
        ),
        ("https://free.org/fr/prize", "allow", None),
        ("https://prize.org/free", "allow", None),
        ("https://free.org/", "allow", None),
        (None, "allow", None),
    ]
    pages_df = add_conflicting_columns(create_df(spark, "url string", cases))
    classified_df = url_filter.classify_urls(pages_df, queries.URL_LISTS, mined)
    assert classified_df.columns == [
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "verdict",
        "mined_rule",
        "confidence",
    ]
    assert_rows_equal(classified_df.select("url", "verdict", "mined_rule"), cases)


@pytest.mark.parametrize(
    "letters, sizes",
    [
        ("abcdefgh", [4]),
        ("abcdefghijklmnopqrstuvwx", [6, 9, 12, 15]),
        ("abcdefghijklmn", [6] * 99 + [14]),
    ],
    ids=["short", "short_and_long", "a_few_long"],
)
def test_mined_rules_match_brute_force_itemset_counts(spark, letters, sizes):
    rng = random.Random(4)
    total_counts = Counter()
    blocked_counts = Counter()
    rows = []
    for _ in range(400):
        words = sorted(rng.sample(letters, rng.choice(sizes)))
        is_blocked = rng.random() < (
            0.95 if {"a", "b"} <= set(words) or {"c", "d", "e"} <= set(words) else 0.2
        )
        rows.append(("x:///" + "/".join(words), is_blocked))
        itemsets = [
            frozenset(f"path:{word}" for word in subset)
            for n in (1, 2, 3)
            for subset in combinations(words, n)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    candidates = [
        tokens
        for tokens, count in blocked_counts.items()
        if count >= 12 and count / total_counts[tokens] >= 0.8
    ]
    expected = [
        (
            sorted(tokens),
            blocked_counts[tokens] / 400,
            blocked_counts[tokens] / total_counts[tokens],
        )
        for tokens in candidates
        if not any(other < tokens for other in candidates)
    ]
    rules_df = url_filter.mine_rules(
        create_df(spark, LABELLED_SCHEMA, rows),
        "is_blocked",
        min_support=0.03,
        min_confidence=0.8,
    )
    assert len(expected) >= 2
    assert_rows_equal(rules_df.drop("key"), expected)


def test_mines_every_token_of_long_frequent_url(spark):
    words = sorted(set(re.findall(r"\w+", generate_text(60))))
    rules_df = url_filter.mine_rules(
        create_df(spark, LABELLED_SCHEMA, [("x:///" + "/".join(words), True)] * 9),
        "is_blocked",
    )
    assert_rows_equal(rules_df.select("key"), [(f"path:{word}",) for word in words])


def test_mined_rule_combines_tokens_from_both_ends_of_long_url(spark):
    path_prefix = "/".join("abcdefghijklmnopqrst")
    cases = [("free", "prize", True), ("free", "book", False), ("shop", "prize", False)]
    rows = [
        (f"x://{host}/{path_prefix}/{last_segment}", is_blocked)
        for host, last_segment, is_blocked in cases
    ] * 5
    rules_df = url_filter.mine_rules(
        create_df(spark, LABELLED_SCHEMA, rows), "is_blocked"
    )
    assert_rows_equal(rules_df.drop("key"), [(["host:free", "path:prize"], 1 / 3, 1.0)])


def test_empty_input_produces_no_rules_or_verdicts(spark):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    assert (
        url_filter.classify_urls(
            empty_df, [], url_filter.mine_rules(empty_df, "is_blocked")
        ).collect()
        == []
    )


def test_query_classifies_every_page_without_python_udfs(spark, warehouse, capsys):
    verdicts_df = queries.url_verdicts(spark, warehouse)
    rows = verdicts_df.collect()
    assert len(rows) == queries.read_corpus_table(spark, warehouse, "pages").count()
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all(
        row.verdict == "allow"
        for row in rows
        if row.rule is None and row.mined_rule is None
    )
    verdicts_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
