"""Jobs that profile the skew of a ratings export across users, items and rating values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import activity, density
from tasteloom.operators.activity import ACTIVE_USER_THRESHOLD, FREQUENT_ITEM_THRESHOLD
from tasteloom.operators.density import GRID_SIZE, HISTOGRAM_BINS
from tasteloom.operators.interactions import estimate_shape
from tasteloom.sources.sinks import output_folder, stage_parquet
from tasteloom.sources.tables import Data, read_table

CHART_COLUMNS = ("user_id", "rating")


def user_activity(
    spark: SparkSession, data: Data, *, more_than: int = ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Compute the rating count and mean rating per user, and flag active users."""
    return activity.user_activity(read_table(spark, data, "ratings"), more_than)


USER_ACTIVITY_SQL = """
SELECT user_id, count(item_id) AS n_rows, avg(rating) AS mean_rating, n_rows > 20 AS is_active
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def item_activity(
    spark: SparkSession, data: Data, *, more_than: int = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """Compute the rating count and mean rating per item, and flag frequent items."""
    return activity.item_activity(read_table(spark, data, "ratings"), more_than)


ITEM_ACTIVITY_SQL = """
SELECT item_id, count(user_id) AS n_rows, avg(rating) AS mean_rating,
       round_even(mean_rating, 0)::INT AS rating_bucket, n_rows > 10 AS is_frequent
FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id
"""


def active_users(
    spark: SparkSession, data: Data, *, more_than: int = ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Return the users whose rating count exceeds ``more_than``, with their counts."""
    return activity.active_users(user_activity(spark, data, more_than=more_than))


ACTIVE_USERS_SQL = f"SELECT user_id, n_rows FROM ({USER_ACTIVITY_SQL}) WHERE is_active"


def frequent_items(
    spark: SparkSession, data: Data, *, more_than: int = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """Return the items whose rating count exceeds ``more_than``, with their counts."""
    return activity.frequent_items(item_activity(spark, data, more_than=more_than))


FREQUENT_ITEMS_SQL = (
    f"SELECT item_id, n_rows FROM ({ITEM_ACTIVITY_SQL}) WHERE is_frequent"
)


def profile_ratings(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Summarize user and item activity, and write the source tables for the charts.

    Writes ``user_activity``, ``item_activity``, ``active_users``, ``frequent_items``,
    ``rating_hexbin`` and ``rating_marginals``.
    """
    folder = output_folder(spark, output_dir, "profile_ratings")
    ratings_df = read_table(spark, data, "ratings")
    users_df = stage_parquet(
        activity.user_activity(ratings_df), folder, "user_activity"
    )
    items_df = stage_parquet(
        activity.item_activity(ratings_df), folder, "item_activity"
    )
    stage_parquet(activity.active_users(users_df), folder, "active_users")
    stage_parquet(activity.frequent_items(items_df), folder, "frequent_items")
    axes = density.compute_axis_ranges(ratings_df, *CHART_COLUMNS)
    stage_parquet(density.hexbin_density(ratings_df, *axes), folder, "rating_hexbin")
    stage_parquet(
        density.marginal_histogram(ratings_df, axes), folder, "rating_marginals"
    )
    return activity.summarize_activity(users_df, items_df)


ACTIVITY_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, count(*) AS n_ids, min(n_rows) AS min_activity,
           max(n_rows) AS max_activity, avg(n_rows) AS mean_activity,
           count(*) FILTER ({flag_col}) AS n_active, avg(mean_rating) AS mean_of_means
    FROM ({activity_sql})
    """
    for side, flag_col, activity_sql in (
        ("user", "is_active", USER_ACTIVITY_SQL),
        ("item", "is_frequent", ITEM_ACTIVITY_SQL),
    )
)


def activity_skew(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the cumulative row share of the most active 1 to 100 percent of users and items."""
    return activity.compute_concentration_curve(read_table(spark, data, "ratings"))


CONCENTRATION_CURVE_SQL = """
WITH counts AS (
    SELECT 'user' AS side, user_id AS raw_id, count(*) AS n FROM ratings GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*) FROM ratings GROUP BY item_id
), placed AS (
    SELECT side, n, ceil(100 * row_number() OVER (PARTITION BY side ORDER BY n DESC, raw_id)
                         / count(*) OVER (PARTITION BY side))::INT AS top_percent
    FROM counts WHERE raw_id IS NOT NULL
)
SELECT side, top_percent, count(*) AS n_ids, sum(n)::BIGINT AS n_rows,
       sum(sum(n)) OVER (PARTITION BY side ORDER BY top_percent)
           / sum(sum(n)) OVER (PARTITION BY side) AS cumulative_share
FROM placed GROUP BY side, top_percent
"""


def rating_hexbin(
    spark: SparkSession, data: Data, *, gridsize: int = GRID_SIZE
) -> DataFrame:
    """Count ratings in hexagonal bins of user id by rating, for the joint density chart."""
    ratings_df = read_table(spark, data, "ratings")
    return density.hexbin_density(
        ratings_df, *density.compute_axis_ranges(ratings_df, *CHART_COLUMNS), gridsize
    )


RATING_HEXBIN_SQL = """
WITH plotted AS (
    SELECT user_id::DOUBLE AS u, rating::DOUBLE AS r
    FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL
), scaled AS (
    SELECT coalesce(50 * (u - min(u) OVER ()) / nullif(max(u) OVER () - min(u) OVER (), 0), 0) AS x,
           coalesce(28 * (r - min(r) OVER ()) / nullif(max(r) OVER () - min(r) OVER (), 0), 0) AS y
    FROM plotted
), candidates AS (
    SELECT round_even(x, 0) AS x1, round_even(y, 0) AS y1,
           floor(x) + 0.5 AS x2, floor(y) + 0.5 AS y2,
           pow(x - x1, 2) + 3 * pow(y - y1, 2) < pow(x - x2, 2) + 3 * pow(y - y2, 2) AS on_whole
    FROM scaled
)
SELECT (2 * if(on_whole, x1, x2))::INT AS cell_x, (2 * if(on_whole, y1, y2))::INT AS cell_y,
       count(*) AS n_rows
FROM candidates GROUP BY ALL
"""


def rating_marginals(
    spark: SparkSession, data: Data, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build equal-width marginal histograms of user id and rating for the density chart."""
    ratings_df = read_table(spark, data, "ratings")
    return density.marginal_histogram(
        ratings_df, density.compute_axis_ranges(ratings_df, *CHART_COLUMNS), bins
    )


RATING_MARGINALS_SQL = """
WITH plotted AS (
    SELECT unnest(['user_id', 'rating']) AS axis, unnest([user_id::DOUBLE, rating::DOUBLE]) AS v
    FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL
), axes AS (
    SELECT axis, min(v) AS low, max(v) - min(v) AS width FROM plotted GROUP BY axis
), counts AS (
    SELECT axis, if(width = 0, 0, least(49, floor(50 * (v - low) / width))) AS bin, count(*) AS n
    FROM plotted JOIN axes USING (axis) GROUP BY ALL
)
SELECT axis, bin::INT AS bin, low + bin * width / 50 AS low_edge,
       low + (bin + 1) * width / 50 AS high_edge, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(50)) AS bin FROM axes) LEFT JOIN counts USING (axis, bin)
"""


def approx_activity_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate quantiles of ratings per user and per item, to choose support thresholds."""
    return activity.support_quantiles(read_table(spark, data, "ratings"))


def approx_matrix_shape(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the shape and density of the rating matrix in one scan, to size a training job."""
    return estimate_shape(read_table(spark, data, "ratings"))
