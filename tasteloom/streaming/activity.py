"""Streaming jobs for rating activity: daily metrics, top-rated items and user eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteloom.functions.fields import truncate_to_utc_day, to_epoch_seconds
from tasteloom.functions.ranking import DEFAULT_TOP_K
from tasteloom.operators.cleaning import drop_incomplete
from tasteloom.operators.popularity import best_rated, item_totals
from tasteloom.operators.skew import join_dimension, top_per_group
from tasteloom.operators.support import MIN_SUPPORT, supported_ids
from tasteloom.plans import sql_parts as sql
from tasteloom.sources.tables import Data, read_table, table_path
from tasteloom.sources.versioned import UpsertTable, VersionedTable, totals_table
from tasteloom.streaming.runner import StreamJob, deduplicate_stream

LATE_AFTER_SECONDS = 3600


def daily_activity_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that :func:`stream_daily_activity` maintains in ``folder``."""
    schema = (
        "day_start bigint, n_events bigint, n_users bigint, mean_rating double, n_late bigint, "
        "n_ratings bigint, rating_sum double"
    )
    mean_rating = F.try_divide("rating_sum", "n_ratings")
    path = f"{folder}/daily_activity"
    return totals_table(spark, path, schema, "day_start", mean_rating=mean_rating)


def stream_daily_activity(
    spark: SparkSession, data: Data, output_dir: str | None = None, **pace: object
) -> DataFrame:
    """Aggregate incoming ratings by event-time day, including late arrivals.

    Each feed row is unpivoted into an event record and a daily active user record. Both are
    deduplicated, so all counts are additive across batches, including the distinct user count.
    """
    job = StreamJob.open(spark, "stream_daily_activity", output_dir, **pace)
    table = daily_activity_table(spark, job.folder)
    events_df = job.read(data, "rating_feed").filter(F.col("ts").isNotNull())
    activity_df = events_df.select(
        F.expr("stack(2, true, event_id, false, user_id) AS (is_event, subject)"),
        truncate_to_utc_day("ts").alias("day_start"),
        (to_epoch_seconds("logged_at") - LATE_AFTER_SECONDS > F.col("ts")).alias(
            "is_late"
        ),
        "rating",
    ).filter(F.col("subject").isNotNull())

    is_event = F.col("is_event")
    increments_df = deduplicate_stream(
        activity_df, ["is_event", "subject", "day_start"]
    ).select(
        "day_start",
        is_event.cast("long").alias("n_events"),
        (~is_event).cast("long").alias("n_users"),
        (is_event & F.col("is_late")).cast("long").alias("n_late"),
        (is_event & F.col("rating").isNotNull()).cast("long").alias("n_ratings"),
        F.when(is_event, F.col("rating").cast("double")).alias("rating_sum"),
    )
    job.for_each_batch(increments_df, table.upsert)
    return table.read().drop("n_ratings", "rating_sum")


DAILY_ACTIVITY_SQL = f"""
WITH {sql.EVENTS}
SELECT ts - (ts % 86400 + 86400) % 86400 AS day_start, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       count(*) FILTER (floor(epoch(logged_at)) - ts > 3600) AS n_late
FROM events WHERE ts IS NOT NULL GROUP BY day_start
"""


def top_items_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the top-k table that :func:`stream_popular_items` publishes in ``folder``."""
    schema = "pos int, item_id bigint, mean_rating double, n_ratings bigint"
    return VersionedTable(spark, f"{folder}/top_items", schema)


def stream_popular_items(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    **pace: object,
) -> DataFrame:
    """Publish the popularity model's top-k items after each batch, seeded with training ratings."""
    job = StreamJob.open(spark, "stream_popular_items", output_dir, **pace)
    schema = "item_id bigint, rating_sum double, n_ratings bigint"
    totals = totals_table(spark, f"{job.folder}/item_totals", schema, "item_id")
    top_items = top_items_table(spark, job.folder)
    if not totals.exists():
        totals.upsert(item_totals(read_table(spark, data, "train_ratings")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.upsert(item_totals(batch_df), batch_id)
        top_items.publish(best_rated(totals.read(), k))

    job.for_each_batch(job.read_events(data).select("item_id", "rating"), process_batch)
    if not top_items.exists():
        top_items.publish(best_rated(totals.read(), k))
    return top_items.read()


CURRENT_TOP_ITEMS_SQL = f"""
WITH {sql.EVENTS}
SELECT row_number() OVER (ORDER BY sum(rating::DOUBLE) / count(*) DESC, item_id)::INT AS pos,
       item_id, sum(rating::DOUBLE) / count(*) AS mean_rating, count(*) AS n_ratings
FROM (SELECT * FROM train_ratings UNION ALL BY NAME SELECT * FROM events)
WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id QUALIFY pos <= 100
"""


def eligible_users_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the newly eligible users table that :func:`stream_user_support` maintains in ``folder``."""

    def merge_latest(df: DataFrame) -> DataFrame:
        crossing_event_id = F.max_by("crossing_event_id", "n_new").alias(
            "crossing_event_id"
        )
        max_counts = (F.max(name).alias(name) for name in ("n_before", "n_new"))
        return df.groupBy("user_id").agg(*max_counts, crossing_event_id)

    schema = "user_id bigint, n_before bigint, n_new bigint, crossing_event_id bigint"
    return UpsertTable(
        spark, f"{folder}/eligible_users", schema, ["user_id"], merge_latest
    )


def _progress_table(spark: SparkSession, folder: str, needed: int) -> UpsertTable:
    """Return the table of each user's new event count and lowest ``needed`` event ids.

    Only these events can take the user over the support threshold.
    """

    def merge_progress(df: DataFrame) -> DataFrame:
        lowest_ids = F.slice(
            F.sort_array(F.flatten(F.collect_list("lowest"))), 1, needed
        )
        return df.groupBy("user_id").agg(
            F.max("n_before").alias("n_before"),
            F.sum("n_new").alias("n_new"),
            lowest_ids.alias("lowest"),
        )

    schema = "user_id bigint, n_before bigint, n_new bigint, lowest array<bigint>"
    return UpsertTable(
        spark, f"{folder}/support_progress", schema, ["user_id"], merge_progress
    )


def _batch_progress(events_df: DataFrame, before: DataFrame, needed: int) -> DataFrame:
    """Compute a batch's progress table updates, excluding users with enough baseline support."""
    counts_df = events_df.groupBy("user_id").agg(F.count("*").alias("n_new"))
    first_events_df = top_per_group(events_df, ["user_id"], ["event_id"], needed)
    lowest_ids_df = first_events_df.groupBy("user_id").agg(
        F.collect_list("event_id").alias("lowest")
    )
    progress_df = counts_df.join(lowest_ids_df, "user_id").join(
        before, "user_id", "left"
    )
    return progress_df.fillna({"n_before": 0}).filter(F.col("n_before") < needed)


def stream_user_support(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    item_support: int = MIN_SUPPORT,
    user_support: int = MIN_SUPPORT,
    **pace: object,
) -> DataFrame:
    """Detect users whose new ratings of supported items take them over the support threshold.

    ``crossing_event_id`` identifies the event that crosses the threshold in event id order,
    so a late-arriving event can still change it.
    """
    job = StreamJob.open(spark, "stream_user_support", output_dir, **pace)
    ratings_df = read_table(spark, data, "ratings")
    min_ratings = user_support + 1
    fingerprint_args = (table_path(data, "ratings"), item_support)
    item_ids_df = supported_ids(ratings_df, "item_id", item_support)
    supported_items_df = job.side_table(
        "supported_items", item_ids_df, *fingerprint_args
    )

    def filter_supported(df: DataFrame) -> DataFrame:
        return join_dimension(
            drop_incomplete(df), supported_items_df, "item_id", "left_semi"
        )

    user_counts_df = (
        filter_supported(ratings_df)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_before"))
    )
    baseline_df = job.side_table("earlier_support", user_counts_df, *fingerprint_args)
    progress = _progress_table(spark, job.folder, min_ratings)
    eligible_users = eligible_users_table(spark, job.folder)
    crossing_id = F.try_element_at(
        "lowest", (min_ratings - F.col("n_before")).cast("int")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress.upsert(
            _batch_progress(filter_supported(batch_df), baseline_df, min_ratings),
            batch_id,
        )
        affected_df = progress.read().join(
            batch_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        eligible_df = affected_df.filter(crossing_id.isNotNull()).withColumn(
            "crossing_event_id", crossing_id
        )
        eligible_users.upsert(eligible_df, batch_id)

    job.for_each_batch(job.read_events(data), process_batch)
    return eligible_users.read()


NEWLY_ELIGIBLE_USERS_SQL = f"""
WITH {sql.EVENTS}, supported AS (
    SELECT item_id FROM ratings GROUP BY item_id HAVING count(rating) > 50
), earlier AS (
    SELECT user_id, count(rating) AS n FROM ratings SEMI JOIN supported USING (item_id) GROUP BY 1
)
SELECT user_id, coalesce(n, 0) AS n_before, count(*) OVER (PARTITION BY user_id) AS n_new,
       event_id AS crossing_event_id
FROM events SEMI JOIN supported USING (item_id) LEFT JOIN earlier USING (user_id)
WHERE {sql.COMPLETE}
QUALIFY n_before + row_number() OVER (PARTITION BY user_id ORDER BY event_id) = 51
"""
