import pytest
from pyspark.sql import functions as F

from parcelyard.sinks.table import SMALL_TABLE_SETTING, Table
from tests.support import assert_rows_equal, measure_shuffle_bytes, stop_at_commit


@pytest.fixture(params=["1000000", "0"], ids=["small", "large"])
def table(spark, tmp_path, configure, request):
    configure({SMALL_TABLE_SETTING: request.param})
    return Table(spark, str(tmp_path / "a table [1]"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key string, amount long"
    ).coalesce(1)


def add_up(amounts):
    return amounts.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_first_write_creates_table_even_if_empty(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace_by_key(rows(), ["key"])
    assert table.exists()
    assert_rows_equal(table.read(), [])


def test_replace_by_key_uses_batch_keys_or_explicit_delete_keys(table, rows):
    table.append(rows(("a", 1), ("a", 2), (None, 3)))
    table.append(rows(("b", 4), ("c", 5)))
    table.replace_by_key(rows(("a", 6), (None, 7)), ["key"])
    table.replace_by_key(rows(("d", 8)), ["key"], delete_keys=rows(("b", 0), (None, 0)))
    assert_rows_equal(
        table.read(), [("a", 6), (None, 3), (None, 7), ("c", 5), ("d", 8)]
    )


def test_merge_combines_existing_and_new_rows_including_null_keys(table, rows):
    for batch_df in (
        rows(("a", 1), (None, 1)),
        rows(("z", 5)),
        rows(("a", 1), ("a", 1)),
        rows((None, 1)),
        rows(),
    ):
        table.merge(batch_df, ["key"], add_up)
    assert_rows_equal(table.read(), [("a", 3), (None, 2), ("z", 5)])
    assert_rows_equal(
        table.rows_with(rows((None, 0), ("z", 0)).select("key")), [(None, 2), ("z", 5)]
    )


def test_named_step_is_idempotent_across_other_commits(table, rows):
    table.merge(rows(("a", 1)), ["key"], add_up, step="first")
    table.update(lambda df: df.coalesce(1))
    table.merge(rows(("a", 1)), ["key"], add_up, step="first")
    table.merge(rows(("a", 1)), ["key"], add_up, step="second")
    assert_rows_equal(table.read(), [("a", 2)])


def test_overwrite_resets_applied_steps(table, rows):
    for _ in range(2):
        table.overwrite(rows(("a", 1)))
        table.update(
            lambda df: df.withColumn("amount", F.col("amount") * 10), step="scale"
        )
    assert_rows_equal(table.read(), [("a", 10)])


def test_failed_commit_leaves_table_unchanged_and_retry_succeeds(
    table, rows, monkeypatch
):
    table.overwrite(rows(("a", 1), ("b", 1)))
    snapshot_df = table.read()
    with stop_at_commit(monkeypatch, 1):
        table.replace_by_key(rows(("a", 2)), ["key"])
    assert_rows_equal(table.read(), [("a", 1), ("b", 1)])
    table.replace_by_key(rows(("a", 2)), ["key"])
    assert_rows_equal(table.read(), [("a", 2), ("b", 1)])
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 1)])


def test_append_rejects_schema_mismatch(table, rows):
    table.overwrite(rows(("a", 1)))
    with pytest.raises(ValueError, match="holds struct<key:string,amount:bigint>"):
        table.append(rows(("a", 1)).withColumn("amount", F.lit("text")))


def test_large_table_rewrites_only_files_with_matching_keys(
    spark, tmp_path, configure, rows
):
    configure({SMALL_TABLE_SETTING: "0"})
    table = Table(spark, str(tmp_path))
    table.append(rows(("a", 1), ("c", 1)))
    (unmatched_file,) = table.read().inputFiles()
    table.append(rows(("b", 1), ("d", 1)))
    (matched_file,) = set(table.read().inputFiles()) - {unmatched_file}
    table.replace_by_key(rows(("b", 2)), ["key"])
    assert unmatched_file in table.read().inputFiles()
    old_manifests = [
        f"file://{tmp_path}/versions/{version:012d}.json" for version in (1, 2)
    ]
    assert [f"file://{path}" for path in table.unused_files()] == [
        matched_file,
        *old_manifests,
    ]


def test_compaction_clusters_adjacent_keys_in_one_file(spark, tmp_path, configure):
    configure(
        {
            SMALL_TABLE_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(8000).repartition(8, "id"))
    table.compact(["id"])
    files_before = set(table.read().inputFiles())
    table.replace_by_key(spark.range(7900, 8000), ["id"])
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        8,
        1,
    )


def test_latest_waybill_lookup_prunes_older_rows_per_key_prefix(
    spark, tmp_path, configure, rows
):
    configure({SMALL_TABLE_SETTING: "0"})
    waybills = [
        (f"{prefix}LP{number:05}", number)
        for prefix in ("10", "11", "88", "99")
        for number in range(1000)
    ]
    table = Table(spark, str(tmp_path))
    table.overwrite(rows(("-", 0), (None, 0), *waybills))
    batch_rows = [
        ("-", 0),
        (None, 0),
        *(waybill for waybill in waybills if waybill[1] >= 990),
    ]
    assert_rows_equal(table.rows_around(rows(*batch_rows)), batch_rows)


def test_lookup_finds_all_keys_across_many_prefixes(table, rows):
    keys = [(f"{number:03}", number) for number in range(0, 1000, 3)] + [
        ("", 0),
        (None, 0),
    ]
    table.overwrite(rows(*keys))
    assert_rows_equal(table.rows_around(rows(*keys)), keys)


def test_reader_sees_commits_from_another_writer(spark, table, rows):
    reader = Table(spark, table.path)
    for amount in (1, 2):
        table.overwrite(rows(("a", amount)))
        assert_rows_equal(reader.read(), [("a", amount)])


@pytest.mark.parametrize("merges", [False, True], ids=["replace", "merge"])
def test_sparse_upsert_shuffles_small_fraction_of_large_table(
    spark, tmp_path, configure, merges
):
    configure({SMALL_TABLE_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = Table(spark, str(tmp_path))
    text_col = F.sha2(F.col("id").cast("string"), 512)
    table.overwrite(spark.range(0, 20_000, 1, 4).withColumn("text", text_col))
    batch_df = spark.range(0, 20_000, 200, 1).withColumn("text", F.lit("new"))

    def upsert_batch():
        if merges:
            table.merge(
                batch_df,
                ["id"],
                lambda df: df.groupBy("id").agg(F.max("text").alias("text")),
            )
        else:
            table.replace_by_key(batch_df, ["id"])

    assert 0 < measure_shuffle_bytes(spark, upsert_batch) < 20_000 * 128 / 20
    expected_df = spark.range(20_000).withColumn(
        "text", F.when(F.col("id") % 200 == 0, "new").otherwise(text_col)
    )
    assert_rows_equal(table.read(), expected_df.collect())
