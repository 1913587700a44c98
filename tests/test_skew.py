"""Skew-aware operators match standard joins and windows while using smaller tasks."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from ledgerlight.operators.joins import (
    deduplicate_and_join,
    prefilter_by_key,
    skew_join,
)
from ledgerlight.operators.ordered import (
    next_values,
    add_row_numbers,
    previous_values,
    add_running_sums,
)
from ledgerlight.operators.rows import repeat_rows
from ledgerlight.operators.skew import Groups, HeavyKeys
from ledgerlight.storage.scratch import Scratch
from tests.comparison import assert_rows, collect_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark) -> DataFrame:
    """Skewed facts with some null values. Key 7 and the null key each hold a third of the rows."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 100 + 10)
    value = when(row_id % 5 != 0, row_id % 11 - 4).cast("decimal(18,2)")
    return spark.range(3000).select(key.alias("key"), "id", value.alias("value"))


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = collect_row_counts(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_skewed_keys_are_split(facts):
    skewed_keys = HeavyKeys(facts, ["key"])
    assert_rows(
        facts.filter(skewed_keys.pieces(["key"]) > 1).select("key").distinct(),
        [(7,), (None,)],
    )
    assert HeavyKeys(facts, ["id"]).total_pieces() == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, facts, how):
    rows = [(7, "a"), (7, "a"), (7, "b"), (None, "c"), (11, "d"), (5, "e")]
    lookup_df = spark.createDataFrame(rows, "key int, label string")
    joined_df = skew_join(facts, lookup_df, ["key"], how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        facts.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_exact_duplicates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(8000, numPartitions=40).selectExpr("id div 8000 AS id")
    assert largest_task_share(duplicates_df.join(spark.range(1), "id")) == 1
    assert largest_task_share(skew_join(duplicates_df, spark.range(1), ["id"])) < 0.35


def test_skew_join_rejects_full_outer_join(facts):
    with pytest.raises(ValueError, match="full"):
        skew_join(facts, facts, ["key"], "full")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("kept", "copies", "crowd"),
    [
        ("key > 7", "if(id < 100, 2, 1)", 0),
        ("true", "if(id < 100, 2, 1)", 0),
        ("true", "if(id = 3, 2000, 1)", 0),
        ("true", "if(id < 100, 2, 1)", 50),
    ],
    ids=["no heavy key", "heavy keys", "heavy copies", "heavy lookup key"],
)
def test_deduplicate_and_join_matches_count_then_join(
    spark, facts, how, kept, copies, crowd
):
    counts_df = facts.filter(kept).withColumn("copies", expr(copies))
    keys = [7, 7, None, *range(30, 130), *[11] * crowd]
    lookup_df = spark.createDataFrame(list(enumerate(keys)), ["label", "key"])
    joined_df = deduplicate_and_join(
        repeat_rows(counts_df, "copies"), lookup_df, ["key"], "id", how
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        counts_df.join(lookup_df, "key", how)
    )


def test_deduplicate_and_join_distributes_skewed_key(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    single_key_df = spark.range(8000).selectExpr("id div 8000 AS key", "id")
    joined_df = deduplicate_and_join(
        single_key_df, spark.range(100).toDF("key"), ["key"], "id"
    )
    assert largest_task_share(joined_df) < 0.35


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    df = spark.range(5000)
    assert_rows(prefilter_by_key(df, spark.range(2), "id"), [(0,), (1,)])
    assert prefilter_by_key(df, spark.range(2000), "id") is df


def test_groups_transform_matches_dataframe_transform(facts):
    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(count("*"), F.sum("value"))

    groups = Groups.of(facts.union(facts), ["key"]).distinct()
    assert_rows(groups.heavy.select("key").distinct(), [(7,), (None,)])
    assert collect_row_counts(
        groups.transform(aggregate_by_key).rows()
    ) == collect_row_counts(aggregate_by_key(facts))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_standard_window(facts, keys):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = facts.withColumns(
        {
            "place": F.row_number().over(window),
            "sum": F.sum(zeroifnull("value")).over(window),
        }
    )
    actual_df = add_running_sums(
        Groups.of(facts, keys), order_by, {"place": lit(1), "sum": col("value")}
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("operator", "plain"), [(previous_values, lag), (next_values, lead)]
)
def test_previous_and_next_values_match_lag_and_lead(facts, keys, operator, plain):
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = facts.withColumn("next_to", plain("value").over(window))
    actual_df = operator(Groups.of(facts, keys), ["id"], {"next_to": "value"})
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_row_numbers_follow_sort_order_and_split_ties_across_tasks(spark):
    df = spark.range(3000, numPartitions=8).select(least("id", lit(100)).alias("value"))
    with Scratch(spark) as scratch:
        numbered_df = add_row_numbers(df, [desc("value")], "number", scratch)
        assert_rows(
            numbered_df,
            [(min(2999 - row_number, 100), row_number) for row_number in range(3000)],
        )
        assert len(numbered_df.inputFiles()) > 4


def test_repeat_rows_splits_large_counts_across_tasks(spark):
    counts_df = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 100_001)], "name string, copies long"
    )
    repeated_df = repeat_rows(counts_df, "copies")
    assert_rows(repeated_df.groupBy("name").count(), [("b", 1), ("c", 100_001)])
    assert largest_task_share(repeated_df) < 0.5
