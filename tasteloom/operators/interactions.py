"""Represent ratings as a sparse user-item matrix: ids, contiguous indexes, coordinates and shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.operators.cleaning import USER_ITEM_KEY, drop_incomplete
from tasteloom.operators.skew import join_dimension, number_by_range

SIDES = ("user", "item")
OTHER_SIDE = {"user": "item", "item": "user"}

# A HyperLogLog sketch with 2^15 registers estimates distinct counts with a 0.6% standard error.
SKETCH_BITS = 15


def explode_by_side(ratings: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Unpivot each row into a user row and an item row, so both sides need only one scan.

    Returns ``side``, ``raw_id`` and ``extra_cols``, dropping rows with a null ``raw_id``.
    """
    stacked_ids = F.expr("stack(2, 'user', user_id, 'item', item_id) AS (side, raw_id)")
    return ratings.select(stacked_ids, *extra_cols).filter(F.col("raw_id").isNotNull())


def select_side(df: DataFrame, side: str, *extra_cols: str | Column) -> DataFrame:
    """Filter to one ``side`` and rename ``raw_id`` to that side's id column."""
    return df.filter(F.col("side") == side).select(
        F.col("raw_id").alias(f"{side}_id"), *extra_cols
    )


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item DataFrames with matching columns, keyed by ``side`` and ``raw_id``."""
    user_rows, item_rows = (
        df.withColumnRenamed(f"{side}_id", "raw_id").select(
            F.lit(side).alias("side"), "*"
        )
        for side, df in zip(SIDES, (users, items))
    )
    return user_rows.unionByName(item_rows)


def count_rows_per_id(ratings: DataFrame, count_col: str) -> DataFrame:
    """Count rows per user and per item, returning ``side``, ``raw_id`` and ``count_col``."""
    return (
        explode_by_side(ratings)
        .groupBy("side", "raw_id")
        .agg(F.count("*").alias(count_col))
    )


def distinct_ids(ratings: DataFrame, id_col: str) -> DataFrame:
    """Return the distinct non-null values of an id column."""
    return ratings.select(id_col).filter(F.col(id_col).isNotNull()).distinct()


def distinct_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs with non-null ids, regardless of rating."""
    return (
        ratings.select(*USER_ITEM_KEY)
        .filter("user_id IS NOT NULL AND item_id IS NOT NULL")
        .distinct()
    )


def matrix_ids(ratings: DataFrame) -> DataFrame:
    """Return the distinct users and items in the complete ratings, as ``side`` and ``raw_id``."""
    return explode_by_side(drop_incomplete(ratings)).select("side", "raw_id").distinct()


def index_ids(ids: DataFrame) -> DataFrame:
    """Index distinct ids from 0 by ``raw_id`` within each ``side``, avoiding a single-task sort."""
    numbered = number_by_range(
        ids.select("side", "raw_id"), ["side"], ["raw_id"], "idx"
    )
    return numbered.withColumn("idx", F.col("idx") - 1)


def build_id_index(ratings: DataFrame) -> DataFrame:
    """Map the users and items in the complete ratings to contiguous indexes (side, raw_id, idx)."""
    return index_ids(matrix_ids(ratings))


def encode_interactions(
    df: DataFrame, index: DataFrame, unknown: str = "drop"
) -> DataFrame:
    """Add the matrix coordinates ``user_idx`` and ``item_idx`` from :func:`build_id_index`.

    ``unknown`` controls how to handle a row with an id missing from the index: ``drop`` it,
    ``keep`` it with a null coordinate, or ``raise`` an error.
    """
    if unknown not in ("drop", "keep", "raise"):
        raise ValueError(f"unknown must be drop, keep or raise, got {unknown!r}")
    for side in SIDES:
        join_key, idx_col = f"{side}_id", f"{side}_idx"
        lookup = select_side(index, side, F.col("idx").alias(idx_col))
        df = join_dimension(
            df, lookup, join_key, "inner" if unknown == "drop" else "left"
        )
        if unknown == "raise":
            unknown_id_error = F.raise_error(
                F.format_string(f"Unknown {join_key} %s", join_key)
            )
            df = df.withColumn(idx_col, F.coalesce(idx_col, unknown_id_error))
    return df


def interaction_shape(ids: DataFrame) -> DataFrame:
    """Return one row with ``n_users`` and ``n_items``, given a matrix's distinct ids or index."""
    return ids.agg(
        *(F.count_if(F.col("side") == side).alias(f"n_{side}s") for side in SIDES)
    )


def binary_matrix(train: DataFrame) -> DataFrame:
    """Encode distinct training pairs as matrix coordinates with weight 1, plus the matrix shape."""
    index = build_id_index(train)
    shape = interaction_shape(index).first()
    return encode_interactions(distinct_pairs(drop_incomplete(train)), index).select(
        "user_idx",
        "item_idx",
        F.lit(1.0).alias("weight"),
        F.lit(shape.n_users).cast("long").alias("n_users"),
        F.lit(shape.n_items).cast("long").alias("n_items"),
    )


def _estimate_distinct(values: Column) -> Column:
    """Estimate the distinct count with HyperLogLog; the self-union makes it order-independent."""
    sketch = F.hll_sketch_agg(values, SKETCH_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_shape(ratings: DataFrame) -> DataFrame:
    """Count rows exactly and estimate density and distinct users, items and pairs in one scan."""
    counts = drop_incomplete(ratings).agg(
        F.count("*").alias("n_rows"),
        _estimate_distinct(F.col("user_id")).alias("n_users"),
        _estimate_distinct(F.col("item_id")).alias("n_items"),
        _estimate_distinct(F.xxhash64(*USER_ITEM_KEY)).alias("n_pairs"),
    )
    matrix_size = F.col("n_users").cast("double") * F.col("n_items")
    return counts.withColumn("density", F.try_divide("n_pairs", matrix_size))
