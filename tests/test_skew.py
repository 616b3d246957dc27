"""Test that the skew-aware operators match their standard equivalents and distribute work across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlake.audits.topic import audit_offsets
from cartlake.dataset import load
from cartlake.operators.skew import (
    join_aggregate,
    repeat_rows,
    running_totals,
    with_previous_row,
)
from cartlake.statements import load_statement
from tests.builders import tuples
from tests.compare import assert_same_rows, run_sql

ROW_COUNT = 20_000


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return a DataFrame where half of the rows share one hot key and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 500).when(
        F.col("id") % 7 > 0, F.col("id") % 1000
    )
    return spark.range(ROW_COUNT).select(
        key.alias("key"), F.xxhash64("id").alias("at"), (F.col("id") % 9).alias("x")
    )


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_window_aggregation(skewed, group):
    window = Window.partitionBy(*group).orderBy(F.desc("at"))
    expected = skewed.withColumns(
        {"n": F.count("*").over(window), "total": F.sum("x").over(window)}
    )
    assert_same_rows(
        running_totals(skewed, group, [F.desc("at")], n=F.lit(1), total=F.col("x")),
        expected,
    )


def test_with_previous_row_matches_lag(skewed):
    lag = F.lag(F.struct(*skewed.columns)).over(Window.partitionBy("key").orderBy("at"))
    columns = ("at", "previous.at", "previous.x")
    expected = tuples(skewed.withColumn("previous", lag), *columns)
    assert tuples(with_previous_row(skewed, ["key"], ["at"]), *columns) == expected


def test_join_aggregate_splits_hot_key_across_partitions(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    aggregated = skewed.groupBy("key").agg(F.min("at").alias("first"))
    assert (
        max_partition_rows(skewed.join(aggregated, "key").filter("at >= first"))
        > ROW_COUNT / 2
    )
    assert (
        max_partition_rows(
            join_aggregate(skewed, aggregated, ["key"]).filter("at >= first")
        )
        < ROW_COUNT / 4
    )


def test_repeat_rows_distributes_copies_across_tasks(spark):
    copy_counts = spark.createDataFrame(
        [("a", 1), ("b", 10), ("c", 1001)], "name string, copies long"
    )
    repeated = repeat_rows(copy_counts, "copies", per_task=10)
    assert tuples(repeated.groupBy("name").count()) == tuples(copy_counts)
    assert max_partition_rows(repeated) < 1001


@pytest.mark.parametrize("block_size", [1, 7])
def test_offset_audit_is_independent_of_block_size(spark, small_dir, block_size):
    audit = audit_offsets(load(spark, small_dir, "order_messages"), block_size)
    assert_same_rows(audit, run_sql(small_dir, load_statement("topic_offset_audit")))
