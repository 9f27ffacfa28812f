"""Test that skew handling spreads hot keys across partitions without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tasteloom.operators.skew import (
    join_dimension,
    number_by_range,
    number_rows,
    repeat_rows,
    top_per_group,
)
from tasteloom.plans.reports import FIT_TIMES_SQL
from tasteloom.sources.tables import read_table
from tests.support import assert_rows, final_plan, make_df

N_ROWS = 30_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where half the rows have key 0 and two thirds of those are identical."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "8"})
    return spark.range(0, N_ROWS, 1, 12).selectExpr(
        "if(id % 2 = 0, 0, id % 997) AS key",
        "if(id % 2 = 0 AND id % 3 > 0, null, id) AS value",
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_number_rows_matches_window_row_number_for_hot_keys(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    numbered = number_rows(skewed, ["key"], ["value"], "place", hot_rows=2000)
    assert_rows(numbered, skewed.withColumn("place", row_number))


def test_number_rows_splits_hot_key_with_duplicates_across_partitions(skewed):
    numbered = number_rows(skewed, ["key"], ["value"], "place", hot_rows=2000)
    assert max_partition_fraction(numbered.filter("key = 0 AND place > 0")) < 0.25


def test_global_row_numbers_are_contiguous_across_partitions(skewed):
    numbered = number_by_range(
        skewed.select("key").distinct(), [], [F.desc("key")], "place"
    )
    assert_rows(numbered, [(key, 997 - key) for key in range(997)])
    assert max_partition_fraction(numbered) < 0.25


def test_join_to_aggregate_uses_skew_join(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    joined = join_dimension(skewed, skewed.groupBy("key").count(), "key")
    aggregated = joined.groupBy("key").agg(F.max(F.col("value") / F.col("count")))
    assert "skew=true" in final_plan(aggregated)
    assert joined.count() == N_ROWS


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = final_plan(top_per_group(skewed, ["key"], ["value"], 3))
    assert "row_number(), 3, Partial" in plan.split("Exchange")[1]


def test_top_per_group_matches_window_when_k_is_too_large_for_limit_pushdown(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("value")))
    expected = skewed.withColumn("pos", row_number).filter("pos <= 2000")
    assert_rows(top_per_group(skewed, ["key"], [F.desc("value")], 2000), expected)


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    counts = make_df(
        spark, [("none", 0), ("one", 1), ("many", 10_001)], "name string, n bigint"
    )
    repeated = repeat_rows(counts, F.col("n"), chunk=100)
    assert_rows(repeated.groupBy("name").count(), [("one", 1), ("many", 10_001)])
    assert max_partition_fraction(repeated) < 0.5
