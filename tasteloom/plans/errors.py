"""Jobs that analyze a recommender's prediction errors and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasteloom.functions.ranking import DEFAULT_TOP_K
from tasteloom.operators import clusters, errors
from tasteloom.operators.skew import join_dimension
from tasteloom.plans import sql_parts as sql
from tasteloom.plans.scoring import predict_ratings
from tasteloom.session import materialize, collect_as_local_table
from tasteloom.sources.tables import Data, read_table

_ERROR_SUMMARY = (
    "count(*) AS n_scored, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse"
)


def rating_rmse(spark: SparkSession, data: Data) -> DataFrame:
    """Compute a saved model's rating RMSE on the validation and test splits."""
    predictions = predict_ratings(spark, data, keep_unknown=True)
    return errors.rmse(predictions, ["split"]).drop("mean_error")


RATING_RMSE_SQL = f"""
SELECT split, count(error) AS n_scored, count(*) - count(error) AS n_dropped,
       sqrt(avg(error * error)) AS rmse
FROM (SELECT split, {sql.DOT} - rating AS error FROM heldout_ratings
      LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id))
GROUP BY split
"""


def error_by_support(spark: SparkSession, data: Data) -> DataFrame:
    """Break down rating error by the number of training ratings for the user and the item."""
    train = read_table(spark, data, "train_ratings")
    return errors.errors_by_support(predict_ratings(spark, data), train).drop(
        "n_dropped"
    )


ERROR_BY_SUPPORT_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT split, {sql.magnitude_bucket("by_user")} AS user_band, {sql.magnitude_bucket("by_item")} AS item_band,
       {_ERROR_SUMMARY}
FROM predictions
LEFT JOIN (SELECT user_id, count(item_id) AS by_user FROM train_ratings GROUP BY 1) USING (user_id)
LEFT JOIN (SELECT item_id, count(item_id) AS by_item FROM train_ratings GROUP BY 1) USING (item_id)
GROUP BY ALL
"""


def error_by_genre(spark: SparkSession, data: Data) -> DataFrame:
    """Compute a saved model's mean rating error (bias) and RMSE by genre."""
    movies = read_table(spark, data, "movies")
    return errors.errors_by_genre(predict_ratings(spark, data), movies).drop(
        "n_dropped"
    )


ERROR_BY_GENRE_SQL = f"""
WITH {sql.PREDICTIONS}, {sql.GENRES}
SELECT split, coalesce(genre, '(none)') AS genre, {_ERROR_SUMMARY}
FROM predictions LEFT JOIN genres USING (item_id) GROUP BY ALL
"""


def worst_predicted_users(
    spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the users with the highest RMSE, with their training rating count and top genre."""
    train = read_table(spark, data, "train_ratings")
    movies = read_table(spark, data, "movies")
    return errors.worst_users(predict_ratings(spark, data), train, movies, k)


WORST_USERS_SQL = f"""
WITH {sql.PREDICTIONS}, {sql.GENRES}, users AS (
    SELECT user_id, {_ERROR_SUMMARY} FROM predictions GROUP BY user_id HAVING count(*) > 20
), favourites AS (
    SELECT user_id, genre AS top_genre FROM train_ratings JOIN genres USING (item_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT row_number() OVER (ORDER BY rmse DESC, user_id)::INT AS pos, user_id, n_scored, rmse,
       coalesce(n, 0) AS n_train, top_genre
FROM users
LEFT JOIN (SELECT user_id, count(*) AS n FROM train_ratings GROUP BY user_id) USING (user_id)
LEFT JOIN favourites USING (user_id)
QUALIFY pos <= 100
"""


def catalog_coverage(
    spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute the catalog coverage of served recommendations by item popularity bucket."""
    tables = (
        read_table(spark, data, name)
        for name in ("served_lists", "train_ratings", "movies")
    )
    return errors.coverage_by_support(*tables, k)


CATALOG_COVERAGE_SQL = f"""
SELECT {sql.magnitude_bucket("n")} AS item_band, count(*) AS n_items, count(slots) AS n_served,
       coalesce(sum(slots), 0)::BIGINT AS n_slots, n_served / n_items AS coverage,
       n_slots / sum(sum(slots)) OVER () AS slot_share
FROM movies
FULL JOIN (SELECT item_id, count(*) AS slots FROM served_lists WHERE pos <= 100 GROUP BY item_id)
USING (item_id)
LEFT JOIN (SELECT item_id, count(*) AS n FROM train_ratings GROUP BY item_id) USING (item_id)
GROUP BY item_band
"""


def user_clusters(
    spark: SparkSession, data: Data, *, k: int = clusters.N_CLUSTERS
) -> DataFrame:
    """Cluster users by their latent factors, and label each cluster with its most-rated genre."""
    assignments = clusters.cluster_vectors(read_table(spark, data, "user_factors"), k)
    assignments = materialize(
        assignments.select("user_id", "cluster_id", "centre_dist")
    )
    ratings = join_dimension(
        read_table(spark, data, "train_ratings"), assignments, "user_id"
    )
    top_genres = collect_as_local_table(
        errors.top_genres(ratings, read_table(spark, data, "movies"), "cluster_id")
    )
    return assignments.join(top_genres, "cluster_id", "left").select(
        *assignments.columns, "top_genre"
    )
