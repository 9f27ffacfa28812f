"""Generate top-k recommendations and rating predictions from a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.ranking import DEFAULT_TOP_K
from tasteloom.functions.vectors import dot
from tasteloom.models.factors import FactorModel
from tasteloom.operators.cell_search import ApproximateMatches, approximate_top_k
from tasteloom.operators.cells import CellPartitioning
from tasteloom.operators.cleaning import USER_ITEM_KEY
from tasteloom.operators.interactions import distinct_ids, distinct_pairs
from tasteloom.operators.search import INNER_PRODUCT, TileSizes, explode_matches, top_k
from tasteloom.operators.skew import join_dimension


def build_search_vectors(
    model: FactorModel, biased: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Build user query vectors and item vectors; ``biased`` adds two dimensions for the biases."""
    user_vector = item_vector = F.col("features")
    if biased:
        one = F.lit(1).cast("float")
        user_vector = F.concat("features", F.array("bias", one))
        item_vector = F.concat("features", F.array(one, "bias"))
    return (
        model.users.select(
            F.col("user_id").alias("query_id"), user_vector.alias("vector")
        ),
        model.items.select("item_id", item_vector.alias("vector")),
    )


def recommend_top_k(
    model: FactorModel,
    users: DataFrame | None = None,
    k: int = DEFAULT_TOP_K,
    *,
    biased: bool = False,
    seen: DataFrame | None = None,
    sizes: TileSizes = TileSizes(),
) -> DataFrame:
    """Return each known user's exact top ``k`` by dot product, optionally limited to ``users``.

    ``biased`` adds user and item biases to the score, and pairs in ``seen`` are excluded. Read the
    result with :func:`recommended_ids` or :func:`explode_recommendations`.
    """
    queries, items = build_search_vectors(model, biased)
    excluded = (
        None
        if seen is None
        else seen.select(F.col("user_id").alias("query_id"), "item_id")
    )
    if users is not None:
        query_ids = distinct_ids(users, "user_id").withColumnRenamed(
            "user_id", "query_id"
        )
        queries = queries.join(query_ids, "query_id", "left_semi")
        excluded = (
            None
            if excluded is None
            else join_dimension(excluded, query_ids, "query_id", "left_semi")
        )
    return top_k(queries, items, k, INNER_PRODUCT, excluded, sizes)


def recommend_unseen(
    model: FactorModel,
    train: DataFrame,
    users: DataFrame | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the exact top ``k`` by dot product plus biases, excluding each user's training items."""
    return recommend_top_k(model, users, k, biased=True, seen=train)


def recommend_approximately(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    index: CellPartitioning | None = None,
    **search_options: float,
) -> ApproximateMatches:
    """Return each user's approximate top ``k`` by dot product, without scoring every pair.

    ``search_options`` are passed to :func:`approximate_top_k`. An ``index`` is built if not given.
    """
    queries, items = build_search_vectors(model)
    return approximate_top_k(
        queries, index or items, k, INNER_PRODUCT, **search_options
    )


def recommended_ids(search_results: DataFrame) -> DataFrame:
    """Convert search results to one row per user, with item ids best first in ``recommended``."""
    return search_results.select(
        F.col("query_id").alias("user_id"),
        F.col("matches.item_id").alias("recommended"),
    )


def explode_recommendations(search_results: DataFrame) -> DataFrame:
    """Explode search results into one row per user and ``pos``, with the item and its ``score``."""
    return explode_matches(search_results).select(
        F.col("query_id").alias("user_id"),
        "pos",
        "item_id",
        (0.0 - F.col("cost")).alias("score"),
    )


def exclude_seen(candidates: DataFrame, train: DataFrame) -> DataFrame:
    """Drop candidates whose user-item pair appears in ``train``."""
    return join_dimension(
        candidates, distinct_pairs(train), USER_ITEM_KEY, "left_anti"
    ).select(candidates.columns)


def predict_ratings(
    model: FactorModel, pairs: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add ``prediction``, the unclipped dot product of the user and item vectors, without biases.

    Rows with an unknown user or item are dropped, or get a null prediction if ``keep_unknown``.
    """
    join_type = "left" if keep_unknown else "inner"
    users = model.users.select("user_id", F.col("features").alias("user_vector"))
    items = model.items.select("item_id", F.col("features").alias("item_vector"))
    joined = join_dimension(
        join_dimension(pairs, users, "user_id", join_type), items, "item_id", join_type
    )
    prediction = dot("user_vector", "item_vector", model.rank or 1)
    return joined.select(*pairs.columns, prediction.alias("prediction"))
