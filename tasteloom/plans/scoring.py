"""Jobs that use a saved factor model for recommendations, predictions and training triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasteloom.functions.hashing import DEFAULT_SEED
from tasteloom.functions.ranking import DEFAULT_TOP_K
from tasteloom.models.factors import FactorModel
from tasteloom.operators import cell_search, negatives, recommend
from tasteloom.plans import sql_parts as sql
from tasteloom.sources.sinks import output_folder, write_report
from tasteloom.sources.tables import Data, read_table


def recommend_top_k(
    spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the exact top-k items by dot product for held-out users present in the model."""
    users_df = read_table(spark, data, "heldout_ratings")
    recs_df = recommend.recommend_top_k(FactorModel.load(spark, data), users_df, k)
    return recommend.explode_recommendations(recs_df)


TOP_ITEMS_SQL = f"""
WITH {sql.top_100("lists", sql.factor_scores(sql.DOT))}
SELECT * FROM lists SEMI JOIN heldout_ratings USING (user_id)
"""


def recommend_unseen(
    spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend each user's exact top-k items, scored with biases, excluding their training items."""
    train_df = read_table(spark, data, "train_ratings")
    recs_df = recommend.recommend_unseen(FactorModel.load(spark, data), train_df, k=k)
    return recommend.explode_recommendations(recs_df)


TOP_UNSEEN_ITEMS_SQL = f"""
WITH {sql.top_100("lists", sql.factor_scores(sql.BIASED_DOT), unseen=True)} SELECT * FROM lists
"""


def approx_recommend(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    recall: float = cell_search.TARGET_RECALL,
    max_cells: int = cell_search.MAX_CELLS,
    max_trial_queries: int = cell_search.MAX_TRIAL_QUERIES,
    index_dir: str | None = None,
) -> DataFrame:
    """Recommend approximate top-k items for every user without scoring every user-item pair.

    Writes ``search_report`` with the fraction of pairs scored and the recall measured on trial
    queries. To reuse an index, set ``index_dir`` to the output of a fast search study of the same
    items.
    """
    index = cell_search.load_index(spark, index_dir) if index_dir else None
    settings = {
        "recall": recall,
        "max_cells": max_cells,
        "max_trial_queries": max_trial_queries,
    }
    model = FactorModel.load(spark, data)
    recs_df, report_df = recommend.recommend_approximately(model, k, index, **settings)
    write_report(
        report_df, output_folder(spark, output_dir, "approx_recommend"), "search_report"
    )
    return recommend.explode_recommendations(recs_df)


def served_unseen(spark: SparkSession, data: Data) -> DataFrame:
    """Filter out served recommendations that the user already rated in the training set."""
    served_df = read_table(spark, data, "served_lists")
    return recommend.exclude_seen(served_df, read_table(spark, data, "train_ratings"))


SERVED_UNSEEN_SQL = (
    "SELECT * FROM served_lists ANTI JOIN train_ratings USING (user_id, item_id)"
)


def predict_ratings(
    spark: SparkSession, data: Data, *, keep_unknown: bool = False
) -> DataFrame:
    """Predict held-out ratings, by default dropping users and items unknown to the model."""
    heldout_df = read_table(spark, data, "heldout_ratings")
    pairs_df = heldout_df.select("split", "user_id", "item_id", "rating")
    return recommend.predict_ratings(
        FactorModel.load(spark, data), pairs_df, keep_unknown
    )


PREDICTED_RATINGS_SQL = f"""
WITH {sql.PREDICTIONS} SELECT split, user_id, item_id, rating, prediction FROM predictions
"""


def warp_triples(
    spark: SparkSession,
    data: Data,
    *,
    max_draws: int = negatives.MAX_DRAWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the first sampled negative that violates the ranking margin for each training pair."""
    train_df = read_table(spark, data, "train_ratings")
    return negatives.warp_triples(
        FactorModel.load(spark, data), train_df, max_draws, seed
    )


WARP_TRIPLES_SQL = f"""
WITH catalog AS (
    SELECT *, row_number() OVER (ORDER BY item_id) - 1 AS slot, count(*) OVER () AS n_items
    FROM item_factors
), positives AS (
    SELECT DISTINCT user_id, item_id, {sql.BIASED_DOT} AS bar
    FROM train_ratings JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)
), draws AS (
    SELECT *, {sql.hash32_sql("concat_ws(':', 'warp', 1004, user_id, item_id, n_draws)")}
                  % (SELECT count(*) FROM item_factors) AS slot
    FROM (SELECT *, unnest(range(1, 11))::INT AS n_draws FROM positives)
)
SELECT d.user_id, d.item_id, i.item_id AS negative_id, n_draws,
       ln(greatest(1, (n_items - 1) // n_draws)) AS weight,
       weight * (1 - bar + ({sql.BIASED_DOT})) AS loss
FROM draws d JOIN catalog i USING (slot) JOIN user_factors u USING (user_id)
ANTI JOIN positives p ON p.user_id = d.user_id AND p.item_id = i.item_id
WHERE {sql.BIASED_DOT} > bar - 1
QUALIFY row_number() OVER (PARTITION BY d.user_id, d.item_id ORDER BY n_draws) = 1
"""
