"""Joins, top-k and row numbering that keep tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteloom.session import (
    checkpoint,
    collect_as_local_table,
    apply_job_defaults,
    shuffle_partition_count,
)

Order = Sequence[str | Column]

# Groups above this row count are hot. Only the largest are tracked, to bound the broadcast size.
# Any other group holds less than 1 / MAX_HOT_GROUPS of the rows and is safe for a window function.
HOT_GROUP_ROW_THRESHOLD = 200_000
MAX_HOT_GROUPS = 100_000
SAMPLES_PER_HOT_GROUP = 200

COPIES_PER_CHUNK = 100_000
TOP_K_SALTS = 256
ALL_PARTITIONS = 2**24


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a dimension table with one row per key, splitting hot keys across tasks.

    Spark broadcasts the dimension only if it is small enough. Otherwise adaptive query execution
    (AQE) splits the skewed partitions of ``facts``. AQE skips this when the dimension comes
    directly from an aggregation on the join key, so a no-op coalesce hides its partitioning.
    """
    apply_job_defaults(facts.sparkSession)
    join_keys = [on] if isinstance(on, str) else list(on)
    return facts.join(dimension.coalesce(ALL_PARTITIONS), join_keys, how)


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``pos`` column. Each task emits at most k rows."""
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.selectExpr("int(monotonically_increasing_id() + 1) AS pos", "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``pos`` column.

    Spark limits each group to k rows before the shuffle, so no task receives an entire hot group.
    If k exceeds the threshold for that optimization, salted subgroups are limited first.
    """

    def limit_per_group(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("pos", row_number).filter(F.col("pos") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_salt", F.spark_partition_id() % TOP_K_SALTS)
        df = limit_per_group(salted, *keys, "_salt").drop("_salt", "pos")
    return limit_per_group(df, *keys)


def number_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add 1-based row numbers within a few large groups, spreading each group over many tasks.

    Rows are range-partitioned and numbered within each partition, then offset by their group's row
    count in earlier partitions. The offset table has at most one row per partition plus one per
    group, so the caller must bound the number of groups. Without ``keys`` the whole table is one
    group, and without ``n_partitions`` Spark sizes the partitions by their compressed bytes.
    """
    # Break ties by source partition id so that even identical rows are spread across partitions.
    with_source_id = df.withColumn("_source", F.spark_partition_id())
    partition_args = [n_partitions] if n_partitions else []
    partitioned = checkpoint(
        with_source_id.repartitionByRange(*partition_args, *keys, *order_by, "_source")
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    return partitioned.join(
        F.broadcast(_range_offsets(partitioned, keys)), ["_range", *keys]
    ).select(*df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col))


def _range_offsets(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the offset from ``_serial`` to the in-group row number, per partition and group."""
    range_stats = partitioned.groupBy("_range", *keys).agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    stats_table = range_stats.toArrow().sort_by("_last")
    stats_pdf = stats_table.to_pandas()
    cumulative_rows = (stats_pdf.groupby(list(keys)) if keys else stats_pdf)[
        "_rows"
    ].cumsum()
    offsets = stats_table.append_column(
        "_shift", pa.array(cumulative_rows - stats_pdf["_last"], pa.int64())
    )
    return partitioned.sparkSession.createDataFrame(offsets)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    hot_rows: int = HOT_GROUP_ROW_THRESHOLD,
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted by ``order_by``. Keys must not be null.

    Regular groups use a window function. Groups of more than about ``hot_rows`` rows use
    :func:`number_by_range`. They are detected by sampling, which affects only the strategy, never
    the result.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_GROUP / hot_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_counts = sample_counts.filter(F.col("count") > hot_rows * fraction).orderBy(
        F.desc("count")
    )
    hot_keys = collect_as_local_table(hot_counts.limit(MAX_HOT_GROUPS).select(*keys))
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    if hot_keys.isEmpty():
        return df.withColumn(output_col, row_number)
    numbered_regular = df.join(
        F.broadcast(hot_keys), list(keys), "left_anti"
    ).withColumn(output_col, row_number)
    hot_df = df.join(F.broadcast(hot_keys), list(keys), "left_semi")
    numbered_hot = number_by_range(
        hot_df, keys, order_by, output_col, shuffle_partition_count(df.sparkSession)
    )
    return numbered_regular.unionByName(numbered_hot).select(*df.columns, output_col)


def repeat_rows(
    df: DataFrame, n_copies: Column, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``n_copies`` times. Large counts are chunked and repartitioned first."""
    chunk_starts = F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(chunk))
    chunk_size = F.least(F.col("_copies") - F.col("_start"), F.lit(chunk))
    return (
        df.withColumn("_copies", n_copies)
        .filter(F.col("_copies") > 0)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(df.columns)
    )
