import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parcelyard.llm import quality, queries, sql
from parcelyard.llm.cascade import (
    RuleProfile,
    FilterRule,
    first_rejecting_rule,
    profile_rules,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    collect_column_in_id_order,
    generate_text,
    run_sql,
)
from tests.support import assert_rows_equal

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x\ta b\nc y": (8, 8, 0, 0, 6),
        "a b c A b c": (6, 6, 0, 0, 0),
        "😀é\u00a0<b>\x0b#1": (2, 8, 3, 0, 0),
        "x\n \nx\n \nx \nx\n\n": (4, 4, 0, 2, 4),
    }
    metrics_df = quality.with_quality_metrics(documents(spark, cases))
    assert metrics_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        *METRIC_COLUMNS,
    ]
    assert_rows_equal(
        metrics_df.select("text", *METRIC_COLUMNS),
        [(text, *counts) for text, counts in cases.items()],
    )


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    # Deliberately degraded variants of a synthetic text.
    words = generate_text(120).split()
    cases = {
        generate_text(50): None,
        generate_text(49): "few_words",
        None: "few_words",
        " ".join(words[:75] + words[:25]): None,
        " ".join(words[:74] + words[:26]): "repeated_words",
        " | ".join(words): "symbols",
        " ".join(words).upper(): "capitals",
        " ".join(f"{n * 7919}.{n}" for n in range(100)): "non_letters",
        " ".join(word * 5 for word in words): "few_spaces",
        "\nhome\nnext\n".join(words): "duplicate_lines",
    }
    verdicts_df = documents(spark, cases).withColumn(
        "rule", first_rejecting_rule(quality.prose_rules())
    )
    assert collect_column_in_id_order(verdicts_df, "rule") == list(cases.values())


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        FilterRule(name, F.lit(True)) for name in ("idle", "slow", "echo", "cheap")
    ]
    row_counts = {
        frozenset({"cheap", "echo"}): 30,
        frozenset({"slow"}): 60,
        frozenset(): 10,
    }
    ordered_rules = RuleProfile(
        {"idle": 50, "slow": 100, "echo": 11, "cheap": 10}, row_counts
    ).order(rules)
    assert [rule.name for rule in ordered_rules] == ["cheap", "slow", "echo", "idle"]


def test_profile_measures_cost_and_selectivity(spark):
    is_even = F.col("id") % 2 == 0
    expensive_predicate = (
        F.length(F.sha2(F.repeat(F.col("id").cast("string"), 500_000), 512)) > 0
    )
    rules = [
        FilterRule("costly", expensive_predicate & is_even),
        FilterRule("unknown", F.lit(None).cast("boolean")),
        FilterRule("cheap", is_even),
    ]
    profile = profile_rules(spark.range(100), rules, 100)
    assert profile.rows == {frozenset({"costly", "cheap"}): 50, frozenset(): 50}
    assert profile.order(rules)[0].name == "cheap"


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        FilterRule("zero", F.col("id") == 0),
        FilterRule("divides", 1 / F.col("id") < 0.2),
    ]
    assert spark.range(10).filter(first_rejecting_rule(rules).isNull()).count() == 5


def test_query_matches_reference_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab " * 100_000,
        *("".join(rng.choices("abc#  \n", k=length)) for length in range(0, 600, 7)),
    ]
    pq.write_table(documents(spark, texts).toArrow(), tmp_path / "documents.parquet")
    expected = run_sql(str(tmp_path), "documents", sql.QUALITY_VERDICTS)
    assert_rows_equal(queries.quality_verdicts(spark, str(tmp_path)), expected)


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, warehouse, capsys
):
    verdicts_df = queries.quality_verdicts(spark, warehouse)
    assert_rows_equal(
        verdicts_df, run_sql(warehouse, "documents", sql.QUALITY_VERDICTS)
    )
    verdicts_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_rules_agree_with_quality_labels(spark, warehouse):
    verdicts_df = queries.quality_verdicts(spark, warehouse).filter("n_words >= 50")
    labelled_df = verdicts_df.join(
        queries.read_corpus_table(spark, warehouse, "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.filter_by_quality(documents(spark, []), quality.prose_rules()).collect()
        == []
    )
