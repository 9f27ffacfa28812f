"""Evaluate recommendations against held-out ratings.

Recommendations are rows of ``user_id`` and a ``recommended`` array, ordered best first. There are
two evaluation protocols, and both work with any model:

* ``open``: seen items may be recommended; ground truth is the user's k highest-rated held-out rows.
* ``masked``: seen items are excluded; every held-out item meeting the rating threshold is relevant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.ranking import (
    DEFAULT_TOP_K,
    average_precision_at_k,
    composite_score,
    hit_positions,
    ndcg_at_k,
    precision_at_k,
)
from tasteloom.operators.cleaning import (
    USER_ITEM_KEY,
    RELEVANCE_THRESHOLD,
    drop_null_items,
    filter_relevant,
)
from tasteloom.operators.popularity import broadcast_ranking, popular_items
from tasteloom.operators.skew import join_dimension, top_per_group

CUTOFFS = (1, 5, 10, 20, 50, 100)
BY_SPLIT = ("split",)

# Tolerance for treating a difference as a tie, and the z-score for a 95% confidence interval.
TIE_TOLERANCE = 1e-9
Z_95 = 1.96


def top_rated_per_user(
    heldout: DataFrame, k: int = DEFAULT_TOP_K, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Return each user's top ``k`` rows by rating, with no minimum; ties go to the lower item id."""
    sort_order = [F.desc("rating"), F.asc("item_id")]
    return top_per_group(drop_null_items(heldout), [*by, "user_id"], sort_order, k)


def build_truth_sets(
    heldout: DataFrame, k: int = DEFAULT_TOP_K, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Collect each user's distinct top-rated items as ``truth``, with their count ``n_truth``."""
    return (
        top_rated_per_user(heldout, k, by)
        .groupBy(*by, "user_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("truth"))
        .withColumn("n_truth", F.size("truth"))
    )


def join_ground_truth(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """Join recommendations to ground truth on ``user_id``, dropping users missing from either."""
    return truth.join(recs, "user_id")


def _with_metrics(df: DataFrame, k: int | Column, suffix: str) -> DataFrame:
    hits, n_truth = F.col("hits"), F.col("n_truth")
    return df.withColumns(
        {
            "n_hits": F.size(hits),
            f"precision_at_{suffix}": precision_at_k(hits, k),
            f"ap_at_{suffix}": average_precision_at_k(hits, n_truth, k),
            f"ndcg_at_{suffix}": ndcg_at_k(hits, n_truth, k),
        }
    )


def user_metric_names(k: int | str) -> list[str]:
    """Return the column names for per-user precision, average precision and NDCG at ``k``."""
    return [f"precision_at_{k}", f"ap_at_{k}", f"ndcg_at_{k}"]


def score_lists(df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Add ``n_hits`` and ranking metrics at ``k`` to rows with ``recommended`` and ``truth``."""
    hits = F.filter(
        hit_positions("recommended", "truth"), lambda position: position <= k
    )
    return _with_metrics(
        df.withColumns({"hits": hits, "n_truth": F.size("truth")}), k, str(k)
    )


def mean_scores(
    user_scores: DataFrame, k: int | str = DEFAULT_TOP_K, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Compute precision, MAP and NDCG as unweighted means over users in a single aggregation."""
    precision, average_precision, ndcg = user_metric_names(k)
    return user_scores.groupBy(*by).agg(
        F.count("*").alias("n_users"),
        F.avg(precision).alias(precision),
        F.avg(average_precision).alias(f"map_at_{k}"),
        F.avg(ndcg).alias(ndcg),
    )


def with_composite_score(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Add ``composite``, the score used to compare configurations under the open protocol."""
    composite = composite_score(f"map_at_{k}", f"precision_at_{k}", f"ndcg_at_{k}")
    return scores.withColumn("composite", composite)


def evaluate_popularity(
    train: DataFrame, heldout: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute mean open-protocol scores for the popularity baseline on each held-out split."""
    recs_with_truth = broadcast_ranking(
        popular_items(train, k), build_truth_sets(heldout, k)
    )
    return mean_scores(score_lists(recs_with_truth, k), k)


def collect_served_positions(served: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Collect each user's ``served_positions`` up to ``k`` and the corresponding ``served_items``.

    ``served`` has one row per user and ``pos``, so the arrays never exceed ``k`` entries.
    """
    slot = F.when(F.col("pos") <= k, F.struct("pos", "item_id"))
    recs = served.groupBy("user_id").agg(
        F.sort_array(F.collect_list(slot)).alias("slots")
    )
    return recs.selectExpr(
        "user_id", "slots.pos AS served_positions", "slots.item_id AS served_items"
    )


def served_hits(
    served: DataFrame, truth: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ground truth for users in ``served``, with hit positions up to ``k`` as ``hits``.

    Positions are used as given, including gaps; a duplicate item counts at its best position.
    """
    hits = F.transform(
        hit_positions("served_items", "truth"),
        lambda idx: F.element_at("served_positions", idx.cast("int")),
    )
    recs_with_truth = join_ground_truth(collect_served_positions(served, k), truth)
    return recs_with_truth.select(*truth.columns, hits.alias("hits"))


def score_served(
    served: DataFrame, truth: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute per-user metrics at ``k`` for recommendations stored as one row per position."""
    return _with_metrics(served_hits(served, truth, k), k, str(k))


def scores_by_cutoff(
    served: DataFrame, truth: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Return mean metrics for ``served`` at each cutoff ``k``, computing the hits only once."""
    hits_by_cutoff = (
        served_hits(served, truth, max(cutoffs))
        .withColumn("k", F.explode(F.lit(list(cutoffs))))
        .withColumn("hits", F.filter("hits", lambda position: position <= F.col("k")))
    )
    return mean_scores(
        _with_metrics(hits_by_cutoff, F.col("k"), "k"), "k", ["split", "k"]
    )


def paired_differences(
    served_scores: DataFrame, model_scores: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Summarize per-user score differences (model minus served) by split and metric.

    Pairing removes the large between-user variance, so small gains can be distinguished from noise.
    """

    def unpivot_metrics(user_scores: DataFrame, value_col: str) -> DataFrame:
        wide = user_scores.select("split", "user_id", *user_metric_names(k))
        renamed = wide.toDF("split", "user_id", "precision", "ap", "ndcg")
        return renamed.unpivot(["split", "user_id"], None, "metric", value_col)

    paired_scores = unpivot_metrics(served_scores, "served").join(
        unpivot_metrics(model_scores, "model"), ["split", "user_id", "metric"]
    )
    difference = F.col("model") - F.col("served")
    mean_diff = F.avg(difference)
    std_error = F.stddev_samp(difference) / F.sqrt(F.count("*"))
    return paired_scores.groupBy("split", "metric").agg(
        F.count("*").alias("n_users"),
        F.avg("served").alias("served_mean"),
        F.avg("model").alias("model_mean"),
        mean_diff.alias("mean_diff"),
        F.count_if(difference > TIE_TOLERANCE).alias("n_better"),
        F.count_if(difference < -TIE_TOLERANCE).alias("n_worse"),
        std_error.alias("std_error"),
        (mean_diff - Z_95 * std_error).alias("ci_low"),
        (mean_diff + Z_95 * std_error).alias("ci_high"),
    )


def graded_ndcg(predictions: DataFrame, k: int) -> DataFrame:
    """Compute mean NDCG at ``k`` per split, ranking each user's rated rows by ``prediction``.

    The rating is used as the gain. This measures preference among items a user has rated, which
    is what an explicit-feedback model learns, rather than which items they will interact with.
    """
    dcg = F.sum(F.greatest("rating", F.lit(0)) / F.log2(F.col("pos") + 1))
    group_keys = [*BY_SPLIT, "user_id"]
    actual_dcg, ideal_dcg = (
        top_per_group(
            predictions,
            group_keys,
            [F.desc(sort_col), F.xxhash64(*USER_ITEM_KEY, "rating")],
            k,
        )
        .groupBy(*group_keys)
        .agg(dcg.alias(sort_col))
        for sort_col in ("prediction", "rating")
    )
    ndcg = F.avg(F.try_divide("prediction", "rating")).alias(f"graded_ndcg_at_{k}")
    return actual_dcg.join(ideal_dcg, group_keys).groupBy(*BY_SPLIT).agg(ndcg)


def relevant_pairs(
    heldout: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Return masked-protocol ground truth: distinct (split, user, item) rated >= ``threshold``."""
    return (
        filter_relevant(heldout, threshold).select("split", *USER_ITEM_KEY).distinct()
    )


def count_hits(recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Count relevant items (``n_relevant``) and hits (``n_hits``) per split and user in ``relevant``.

    Relevant items are not collected into an array because their number per user is unbounded.
    """
    return (
        join_dimension(
            relevant, recs.select("user_id", "recommended"), "user_id", "left"
        )
        .groupBy("split", "user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count_if(F.array_contains("recommended", F.col("item_id"))).alias(
                "n_hits"
            ),
        )
    )


def mean_precision(
    hits: DataFrame, k: int = DEFAULT_TOP_K, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Aggregate per-user ``n_hits`` into a user count, total hits and mean precision at ``k``."""
    totals = hits.groupBy(*by).agg(
        F.count("*").alias("n_users"), F.sum("n_hits").alias("n_hits")
    )
    return totals.withColumn(
        f"precision_at_{k}", F.col("n_hits") / (k * F.col("n_users"))
    )
