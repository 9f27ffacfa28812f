"""Jobs that evaluate served recommendations and saved models against held-out ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tasteloom.functions.ranking import DEFAULT_TOP_K
from tasteloom.models.factors import FactorModel
from tasteloom.operators import evaluation, protocols
from tasteloom.operators.cleaning import RELEVANCE_THRESHOLD
from tasteloom.plans import sql_parts as sql
from tasteloom.session import materialize
from tasteloom.sources.tables import Data, read_split_tables, read_table


def truth_sets(spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build each held-out user's ground truth from their highest ratings."""
    return evaluation.build_truth_sets(read_table(spark, data, "heldout_ratings"), k)


TRUTH_SETS_SQL = f"""
WITH {sql.truth()}
SELECT split, user_id, list(item_id ORDER BY item_id) AS truth, count(*)::INT AS n_truth
FROM truth GROUP BY split, user_id
"""


def ranking_metrics_per_user(
    spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute per-user ranking metrics for any recommender's served lists on held-out ratings."""
    served_lists = read_table(spark, data, "served_lists")
    user_metrics = evaluation.score_served(
        served_lists, truth_sets(spark, data, k=k), k
    )
    return user_metrics.select(
        "split", "user_id", "n_truth", "n_hits", *evaluation.user_metric_names(k)
    )


_SERVED_TRUTH = """served_truth AS (
    SELECT * FROM truth SEMI JOIN served_lists USING (user_id)
    LEFT JOIN (SELECT user_id, item_id, min(pos) AS best FROM served_lists GROUP BY ALL)
    USING (user_id, item_id)
)"""

SERVED_USER_SCORES_SQL = f"""
WITH {sql.truth()}, {_SERVED_TRUTH}, matched AS (
    SELECT *, CASE WHEN best <= 100 THEN best END AS pos FROM served_truth
), {sql.user_scores()}
SELECT split, user_id, n_truth, n_hits,
       prec AS precision_at_100, ap AS ap_at_100, ndcg AS ndcg_at_100
FROM user_scores
"""


def ranking_metrics_by_cutoff(
    spark: SparkSession, data: Data, *, cutoffs: Sequence[int] = evaluation.CUTOFFS
) -> DataFrame:
    """Compute the mean precision, AP and NDCG of the served lists at each cutoff."""
    served_lists = read_table(spark, data, "served_lists")
    return evaluation.scores_by_cutoff(served_lists, truth_sets(spark, data), cutoffs)


SCORES_BY_CUTOFF_SQL = f"""
WITH {sql.truth()}, {_SERVED_TRUTH}, matched AS (
    SELECT *, CASE WHEN best <= k THEN best END AS pos
    FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS k FROM served_truth)
), {sql.user_scores("split, k", "k")}
{sql.mean_scores("split, k", "k")}
"""


def stored_model_eval(
    spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Evaluate a saved model's top-k lists, including seen items, on validation and test splits."""
    ground_truth = materialize(truth_sets(spark, data, k=k))
    return evaluation.mean_scores(
        protocols.score_open(FactorModel.load(spark, data), ground_truth, k), k
    )


_MODEL_USER_SCORES = f"""
WITH {sql.truth()}, {sql.top_100("lists", sql.factor_scores(sql.DOT))}, matched AS (
    SELECT * FROM truth SEMI JOIN user_factors USING (user_id)
    LEFT JOIN lists USING (user_id, item_id)
), {sql.user_scores()}
"""

STORED_MODEL_SCORES_SQL = _MODEL_USER_SCORES + sql.mean_scores()


def paired_model_test(
    spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Test whether a saved model outperforms the served lists, with paired confidence intervals."""
    ground_truth = materialize(truth_sets(spark, data, k=k))
    served_metrics = evaluation.score_served(
        read_table(spark, data, "served_lists"), ground_truth, k
    )
    model_metrics = protocols.score_open(FactorModel.load(spark, data), ground_truth, k)
    return evaluation.paired_differences(served_metrics, model_metrics, k)


PAIRED_DIFFERENCES_SQL = f"""
SELECT split, metric, count(*) AS n_users, avg(served) AS served_mean, avg(model) AS model_mean,
       avg(model - served) AS mean_diff,
       count(*) FILTER (model - served > 1e-9) AS n_better,
       count(*) FILTER (model - served < -1e-9) AS n_worse,
       stddev_samp(model - served) / sqrt(count(*)) AS std_error,
       mean_diff - 1.96 * std_error AS ci_low, mean_diff + 1.96 * std_error AS ci_high
FROM (
    SELECT split, unnest(['precision', 'ap', 'ndcg']) AS metric, unnest([prec, ap, ndcg]) AS model,
           unnest([precision_at_100, ap_at_100, ndcg_at_100]) AS served
    FROM ({SERVED_USER_SCORES_SQL})
    JOIN ({_MODEL_USER_SCORES} SELECT * FROM user_scores) USING (split, user_id)
)
GROUP BY split, metric
"""


def unseen_precision(
    spark: SparkSession,
    data: Data,
    *,
    k: int = DEFAULT_TOP_K,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute a saved ranking model's precision@k, excluding each user's training items."""
    model = FactorModel.load(spark, data)
    train, heldout = read_split_tables(spark, data)
    relevant_pairs = protocols.known_relevant_pairs(
        heldout, model.users, model.items, threshold
    )
    return protocols.unseen_precision_at_k(model, relevant_pairs, train, k)


UNSEEN_PRECISION_SQL = f"""
WITH {sql.top_100("lists", sql.factor_scores(sql.BIASED_DOT), unseen=True)}, relevant AS (
    SELECT DISTINCT split, user_id, item_id FROM heldout_ratings
    SEMI JOIN user_factors USING (user_id) SEMI JOIN item_factors USING (item_id)
    WHERE rating >= 2
)
SELECT split, count(DISTINCT user_id) AS n_users, count(pos) AS n_hits,
       n_hits / (100 * n_users) AS precision_at_100
FROM relevant LEFT JOIN lists USING (user_id, item_id) GROUP BY split
"""


def protocol_comparison(
    spark: SparkSession, data: Data, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare the popularity baseline and a saved model on the same users under both protocols."""
    model = FactorModel.load(spark, data)
    return protocols.compare_protocols(model, *read_split_tables(spark, data), k)


_MEAN_SCORES = (
    "SELECT user_id, item_id, mean_rating AS score FROM user_factors, ranking"
)

PROTOCOL_COMPARISON_SQL = f"""
WITH {sql.MEAN_RANKING}, {sql.truth()},
{sql.top_100("open_popularity", _MEAN_SCORES)},
{sql.top_100("masked_popularity", _MEAN_SCORES, unseen=True)},
{sql.top_100("open_factors", sql.factor_scores(sql.BIASED_DOT))},
{sql.top_100("masked_factors", sql.factor_scores(sql.BIASED_DOT), unseen=True)}, lists AS (
    SELECT 'open' AS protocol, 'popularity' AS ranker, * FROM open_popularity
    UNION ALL SELECT 'masked', 'popularity', * FROM masked_popularity
    UNION ALL SELECT 'open', 'factors', * FROM open_factors
    UNION ALL SELECT 'masked', 'factors', * FROM masked_factors
), truths AS (
    SELECT 'open' AS protocol, * FROM truth
    UNION SELECT 'masked', split, user_id, item_id FROM heldout_ratings
          WHERE rating >= 2 AND item_id IS NOT NULL
)
SELECT split, protocol, ranker, count(DISTINCT user_id) AS n_users, count(pos) AS n_hits,
       n_hits / (100 * n_users) AS precision_at_100
FROM (SELECT *, unnest(['popularity', 'factors']) AS ranker FROM truths)
SEMI JOIN user_factors USING (user_id)
LEFT JOIN lists USING (protocol, ranker, user_id, item_id)
GROUP BY split, protocol, ranker
"""
