"""Filter and validate ratings, and deduplicate them to the latest per user-item pair."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.operators.skew import repeat_rows
from tasteloom.session import materialize
from tasteloom.sources.tables import RATING_COLUMNS

USER_ITEM_KEY = ("user_id", "item_id")

# Minimum held-out rating for an item to count as relevant to a user.
RELEVANCE_THRESHOLD = 2.0

# Valid ratings: 0.5 to 5 stars in half-star steps.
RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of an export, with row counts per outcome."""

    accepted: DataFrame
    rejected: DataFrame
    counts: DataFrame


def project_interactions(ratings: DataFrame) -> DataFrame:
    """Select user, item and rating for model training, dropping rows where any is null."""
    return drop_incomplete(ratings).select(*USER_ITEM_KEY, "rating")


def drop_incomplete(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user, item or rating."""
    return ratings.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
    )


def drop_null_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``rating``."""
    return ratings.filter(F.col("rating").isNotNull())


def drop_null_items(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``item_id``."""
    return ratings.filter(F.col("item_id").isNotNull())


def filter_relevant(
    ratings: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Keep rows with a non-null item and a rating of at least ``threshold``."""
    return drop_null_items(ratings).filter(F.col("rating") >= threshold)


def rejection_reason() -> Column:
    """Return the name of the first check a row fails, or null if the row is valid."""
    return (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("item_id").isNull(), "missing_item")
        .when(F.col("rating").isNull(), "missing_rating")
        .when(~F.col("rating").isin(RATING_SCALE), "off_scale")
        .when(F.col("ts").isNull() | (F.col("ts") <= 0), "bad_time")
    )


def validate(ratings: DataFrame) -> ValidationResult:
    """Accept one copy of each valid row; reject duplicates and all invalid rows.

    Duplicates are counted rather than ranked, allowing map-side aggregation before the one shuffle.
    """
    checked = materialize(
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("fault", rejection_reason())
    )
    is_valid = F.col("fault").isNull()
    rejections = checked.withColumns(
        {
            "reason": F.coalesce("fault", F.lit("repeat")),
            "n_rejected": F.col("copies") - is_valid.cast("long"),
        }
    ).filter(F.col("n_rejected") > 0)
    accepted = checked.filter(is_valid).select(*RATING_COLUMNS)
    rejection_counts = rejections.groupBy("reason").agg(
        F.sum("n_rejected").alias("n_rows")
    )
    return ValidationResult(
        accepted=accepted,
        rejected=repeat_rows(rejections, F.col("n_rejected")).select(
            *RATING_COLUMNS, "reason"
        ),
        counts=rejection_counts.union(accepted.agg(F.lit("accepted"), F.count("*"))),
    )


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the latest rating and the row count ``n_rows`` for each user-item pair.

    Null timestamps are treated as oldest; ties are broken by the higher rating.
    """
    latest = F.max(F.struct("ts", "rating")).alias("newest")
    pairs = (
        drop_incomplete(ratings)
        .groupBy(*USER_ITEM_KEY)
        .agg(latest, F.count("*").alias("n_rows"))
    )
    return pairs.select(*USER_ITEM_KEY, "newest.rating", "newest.ts", "n_rows")


def _latest_event() -> Column:
    """Aggregate to the latest event by ``ts``, then ``event_id``, treating nulls as oldest."""
    return F.max(F.struct("ts", "event_id", "rating")).alias("newest")


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per user-item pair, breaking ties by the highest event id."""
    pairs = events.groupBy(*USER_ITEM_KEY).agg(_latest_event())
    return pairs.select(*USER_ITEM_KEY, "newest.rating", "newest.ts", "newest.event_id")


def merge_ratings(rows: DataFrame) -> DataFrame:
    """Upsert events (``outcome`` "inserted") into exported rows ("kept"), giving one row per pair.

    The latest row is chosen as in :func:`latest_events`. An exported row superseded by an event is
    marked "updated". The result can be merged again with further events, in any order.
    """
    is_exported = F.bool_or(F.col("outcome") != "inserted").alias("exported")
    outcome = (
        F.when(~F.col("exported"), "inserted")
        .when(F.col("newest.event_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    pairs = rows.groupBy(*USER_ITEM_KEY).agg(_latest_event(), is_exported)
    return pairs.select(
        *USER_ITEM_KEY,
        "newest.rating",
        "newest.ts",
        "newest.event_id",
        outcome.alias("outcome"),
    )
