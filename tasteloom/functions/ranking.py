"""Per-list ranking metrics, as column expressions over hit positions in ascending order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default recommendation list length and metric cutoff.
DEFAULT_TOP_K = 100


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _discounted_gain(positions: Column) -> Column:
    return _array_sum(F.transform(positions, lambda position: 1 / F.log2(position + 1)))


def hit_positions(recommended: str | Column, relevant: str | Column) -> Column:
    """Return the 1-based positions where ``relevant`` items first appear in ``recommended``."""
    hits = F.array_intersect(recommended, relevant)
    return F.sort_array(
        F.transform(hits, lambda item: F.array_position(recommended, item))
    )


def precision_at_k(hits: Column, k: int | Column) -> Column:
    """Compute precision@k: the hit count divided by ``k``, even for lists shorter than ``k``."""
    return F.size(hits) / k


def average_precision_at_k(hits: Column, n_relevant: Column, k: int | Column) -> Column:
    """Compute AP@k: the sum of the precision at each hit, divided by ``min(n_relevant, k)``."""
    precisions = F.transform(hits, lambda position, index: (index + 1) / position)
    return F.when(
        F.size(hits) > 0, _array_sum(precisions) / F.least(n_relevant, F.lit(k))
    ).otherwise(0.0)


def ndcg_at_k(hits: Column, n_relevant: Column, k: int | Column) -> Column:
    """Compute NDCG@k with binary relevance: the DCG of the hits divided by the ideal DCG."""
    ideal_dcg = _discounted_gain(F.sequence(F.lit(1), F.least(n_relevant, F.lit(k))))
    return F.when(F.size(hits) > 0, _discounted_gain(hits) / ideal_dcg).otherwise(0.0)


def composite_score(map_col: str, precision_col: str, ndcg_col: str) -> Column:
    """Return the unweighted mean of MAP, precision and NDCG, or null if any of them is null."""
    return (F.col(map_col) + F.col(precision_col) + F.col(ndcg_col)) / 3
