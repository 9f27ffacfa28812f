"""Statistics on the distribution of ratings across users and items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteloom.functions.labels import rating_bucket
from tasteloom.operators.interactions import explode_by_side

# Row counts must strictly exceed these thresholds for a user to be active or an item frequent.
ACTIVE_USER_THRESHOLD = 20
FREQUENT_ITEM_THRESHOLD = 10

QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 99)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _aggregate_activity(
    ratings: DataFrame, group_key: str, count_col: str
) -> DataFrame:
    return (
        ratings.filter(F.col(group_key).isNotNull())
        .groupBy(group_key)
        .agg(F.count(count_col).alias("n_rows"), F.avg("rating").alias("mean_rating"))
    )


def user_activity(
    ratings: DataFrame, threshold: int = ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Return each user's count of non-null item ids, mean of all ratings and ``is_active``."""
    users = _aggregate_activity(ratings, "user_id", "item_id")
    return users.withColumn("is_active", F.col("n_rows") > threshold)


def item_activity(
    ratings: DataFrame, threshold: int = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """Return each item's count of non-null user ids, mean rating, bucket and ``is_frequent``."""
    return _aggregate_activity(ratings, "item_id", "user_id").withColumns(
        {
            "rating_bucket": rating_bucket("mean_rating"),
            "is_frequent": F.col("n_rows") > threshold,
        }
    )


def active_users(users: DataFrame) -> DataFrame:
    """Return active users and their row counts from :func:`user_activity` output."""
    return users.filter("is_active").select("user_id", "n_rows")


def frequent_items(items: DataFrame) -> DataFrame:
    """Return frequent items and their row counts from :func:`item_activity` output."""
    return items.filter("is_frequent").select("item_id", "n_rows")


def summarize_activity(users: DataFrame, items: DataFrame) -> DataFrame:
    """Return one summary row for user activity and one for item activity."""

    def summarize_side(side: str, activity: DataFrame, flag_col: str) -> DataFrame:
        return activity.agg(
            F.lit(side).alias("side"),
            F.count("*").alias("n_ids"),
            F.min("n_rows").alias("min_activity"),
            F.max("n_rows").alias("max_activity"),
            F.avg("n_rows").alias("mean_activity"),
            F.count_if(flag_col).alias("n_active"),
            F.avg("mean_rating").alias("mean_of_means"),
        )

    return summarize_side("user", users, "is_active").union(
        summarize_side("item", items, "is_frequent")
    )


def compute_concentration_curve(ratings: DataFrame) -> DataFrame:
    """Return the id count, row count and cumulative row share per side and percentile of ids.

    Percentiles run from most to least active. Ids with equal row counts are interchangeable, so
    instead of ranking individual ids, the running sums operate on distinct counts. A table of n
    rows has fewer than sqrt(2n) of these.
    """
    counts = (
        explode_by_side(ratings)
        .groupBy("side", "raw_id")
        .agg(F.count("*").alias("rows_each"))
    )
    histogram = counts.groupBy("side", "rows_each").agg(F.count("*").alias("ids"))
    window = Window.partitionBy("side")
    rank_ranges = histogram.withColumns(
        {
            "last_place": F.sum("ids").over(window.orderBy(F.desc("rows_each"))),
            "all_ids": F.sum("ids").over(window),
        }
    ).withColumn("places_before", F.col("last_place") - F.col("ids"))

    # Rank p falls in percentile ceil(100 p / n), so percentile c ends at rank floor(c n / 100).
    percentiles = F.sequence(
        F.expr("(100 * (places_before + 1) + all_ids - 1) div all_ids"),
        F.expr("(100 * last_place + all_ids - 1) div all_ids"),
    )
    overlap = F.expr(
        "least(last_place, percent * all_ids div 100)"
        " - greatest(places_before, (percent - 1) * all_ids div 100)"
    )
    curve = (
        rank_ranges.withColumn("percent", F.explode(percentiles))
        .filter(overlap > 0)
        .groupBy("side", F.col("percent").cast("int").alias("top_percent"))
        .agg(
            F.sum(overlap).alias("n_ids"),
            F.sum(overlap * F.col("rows_each")).alias("n_rows"),
        )
    )
    share = F.sum("n_rows").over(window.orderBy("top_percent")) / F.sum("n_rows").over(
        window
    )
    return curve.withColumn("cumulative_share", share)


def support_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Return approximate quantiles of the number of ratings per user and per item."""
    grouped = explode_by_side(ratings, "rating").groupBy("side", "raw_id")
    rating_counts = grouped.agg(F.count("rating").alias("n"))
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = rating_counts.groupBy("side").agg(
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("n", fractions, QUANTILE_ACCURACY).alias("support"),
    )
    return quantiles.select("side", F.inline(F.arrays_zip("pct", "support")))
