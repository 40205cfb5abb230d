import pytest

from parcelyard.operators import joins
from parcelyard.operators.joins import split_by_keys, semi_join
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("words", [1, 8, 1 << 19])
def test_split_preserves_rows_and_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    rows = [(number, name) for number in (None, *range(300)) for name in (None, "a")]
    df = spark.createDataFrame(rows * 2, "number long, name string")
    keys_df = spark.createDataFrame(rows[::7], "number int, name string")
    candidates_df, unmatched_df = split_by_keys(df, keys_df)
    assert_rows_equal(candidates_df.union(unmatched_df), rows * 2)
    assert_rows_equal(semi_join(candidates_df, keys_df), rows[::7] * 2)
    assert not set(collect_sorted_rows(candidates_df)) & set(
        collect_sorted_rows(unmatched_df)
    )


@pytest.mark.parametrize(
    "stored, wanted",
    [
        ("double('-0.0')", "0D"),
        ("double('nan')", "float('nan')"),
        ("1.50", "1.5"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ],
)
def test_split_matches_equal_keys_with_different_representations(spark, stored, wanted):
    candidates_df, unmatched_df = split_by_keys(
        spark.sql(f"SELECT {stored} AS key"), spark.sql(f"SELECT {wanted} AS key")
    )
    assert (candidates_df.count(), unmatched_df.count()) == (1, 0)


def test_split_with_no_keys_returns_no_candidates(spark):
    candidates_df, unmatched_df = split_by_keys(spark.range(5), spark.range(0))
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)
