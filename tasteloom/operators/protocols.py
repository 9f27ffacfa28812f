"""Evaluate factor models and the popularity baseline under the open and masked protocols."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.ranking import DEFAULT_TOP_K
from tasteloom.models.factors import FactorModel
from tasteloom.operators.cleaning import RELEVANCE_THRESHOLD
from tasteloom.operators.evaluation import (
    count_hits,
    mean_precision,
    join_ground_truth,
    relevant_pairs,
    score_lists,
    build_truth_sets,
)
from tasteloom.operators.interactions import distinct_ids, distinct_pairs
from tasteloom.operators.popularity import (
    broadcast_ranking,
    popular_items,
    popular_unseen,
    ranking_array,
)
from tasteloom.operators.recommend import (
    recommend_top_k,
    recommend_unseen,
    recommended_ids,
)
from tasteloom.operators.skew import join_dimension
from tasteloom.session import materialize_and_clean_shuffles


def score_open(
    model: FactorModel, truth: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each known user's top ``k`` by dot product, including seen items, with metrics."""
    recs = recommended_ids(recommend_top_k(model, truth, k))
    return score_lists(join_ground_truth(recs, truth), k)


def known_relevant_pairs(
    heldout: DataFrame,
    users: DataFrame,
    items: DataFrame,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return the relevant held-out pairs whose user is in ``users`` and item is in ``items``."""
    pairs = relevant_pairs(heldout, threshold)
    pairs = join_dimension(
        pairs, distinct_ids(items, "item_id"), "item_id", "left_semi"
    )
    return materialize_and_clean_shuffles(
        join_dimension(pairs, distinct_ids(users, "user_id"), "user_id", "left_semi")
    )


def materialize_seen_pairs(relevant: DataFrame, train: DataFrame) -> DataFrame:
    """Materialize the evaluated users' training pairs for reuse across models."""
    users = distinct_ids(relevant, "user_id")
    return materialize_and_clean_shuffles(
        distinct_pairs(join_dimension(train, users, "user_id", "left_semi"))
    )


def score_masked(
    model: FactorModel, relevant: DataFrame, train: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` unseen items, hits and precision per split and user in ``relevant``."""
    recs = materialize_and_clean_shuffles(
        recommended_ids(recommend_unseen(model, train, relevant, k))
    )
    hits = count_hits(recs, relevant).join(recs, "user_id")
    return hits.withColumn(f"precision_at_{k}", F.col("n_hits") / k)


def unseen_precision_at_k(
    model: FactorModel, relevant: DataFrame, train: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute mean precision per split over the users in ``relevant``, masking training items."""
    recs = recommended_ids(recommend_unseen(model, train, relevant, k))
    return mean_precision(count_hits(recs, relevant), k)


def compare_protocols(
    model: FactorModel, train: DataFrame, heldout: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare baseline and model precision under both protocols, for users known to the model."""
    heldout = join_dimension(
        heldout, model.users.select("user_id"), "user_id", "left_semi"
    )
    truth = build_truth_sets(heldout, k)
    relevant = relevant_pairs(heldout)
    users = materialize_and_clean_shuffles(distinct_ids(heldout, "user_id"))

    open_recs = recommended_ids(recommend_top_k(model, users, k, biased=True))
    unseen_recs = recommended_ids(recommend_unseen(model, train, users, k))
    popular_recs = ranking_array(popular_unseen(train, users, k), ["user_id"])
    hits = {
        ("open", "popularity"): score_lists(
            broadcast_ranking(popular_items(train, k), truth), k
        ),
        ("open", "factors"): score_lists(join_ground_truth(open_recs, truth), k),
        ("masked", "popularity"): count_hits(popular_recs, relevant),
        ("masked", "factors"): count_hits(unseen_recs, relevant),
    }
    labelled = (
        df.selectExpr(
            "split", f"'{protocol}' AS protocol", f"'{ranker}' AS ranker", "n_hits"
        )
        for (protocol, ranker), df in hits.items()
    )
    return mean_precision(
        reduce(DataFrame.union, labelled), k, ["split", "protocol", "ranker"]
    )
