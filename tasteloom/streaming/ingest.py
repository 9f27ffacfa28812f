"""Streaming ingestion jobs: parse raw CSV lines, upsert current ratings and assign folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteloom.operators.cleaning import (
    USER_ITEM_KEY,
    drop_incomplete,
    drop_null_ratings,
    latest_events,
)
from tasteloom.operators.splits import split_users
from tasteloom.plans import sql_parts as sql
from tasteloom.sources.csv import classify_lines
from tasteloom.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA, Data, table_path
from tasteloom.sources.versioned import UpsertTable, totals_table
from tasteloom.streaming.runner import StreamJob

LINE_STATUSES = ("skipped", "staged", "quarantined")


def line_counts_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the per-file line counts table that :func:`stream_ingest_csv` maintains in ``folder``."""
    schema = "file_name string, n_skipped bigint, n_staged bigint, n_quarantined bigint"
    return totals_table(spark, f"{folder}/line_counts", schema, "file_name")


def stream_ingest_csv(
    spark: SparkSession, data: Data, output_dir: str | None = None, **pace: object
) -> DataFrame:
    """Stage CSV lines as they arrive, and count each file's skipped, staged and quarantined lines.

    Valid lines are appended to ``ratings``; malformed lines go to ``quarantine`` with their file name
    and line number. Each batch overwrites its own partition in both, so replays are idempotent.
    """
    job = StreamJob.open(spark, "stream_ingest_csv", output_dir, **pace)
    line_counts = line_counts_table(spark, job.folder)
    sinks_by_status = {
        "staged": ("ratings", RATING_COLUMNS),
        "quarantined": ("quarantine", ("file_name", "line_no", "line_text")),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for status, (table_name, columns) in sinks_by_status.items():
            output_df = batch_df.filter(F.col("status") == status).select(*columns)
            partition_path = f"{table_path(job.folder, table_name)}/batch={batch_id}"
            output_df.write.mode("overwrite").parquet(partition_path)
        status_flags = (
            f"bigint(status = '{name}') AS n_{name}" for name in LINE_STATUSES
        )
        line_counts.upsert(batch_df.selectExpr("file_name", *status_flags), batch_id)

    job.for_each_batch(classify_lines(job.read(data, "rating_lines")), process_batch)
    return line_counts.read()


LINE_COUNTS_SQL = f"""
WITH {sql.PARSED_LINES}, judged AS (
    SELECT *, NOT is_skipped AND len(fields) = 4 AND {sql.COMPLETE} AND ts IS NOT NULL AS is_staged
    FROM parsed_lines
)
SELECT file_name, count(*) FILTER (is_skipped) AS n_skipped,
       count(*) FILTER (is_staged) AS n_staged, count(*) - n_skipped - n_staged AS n_quarantined
FROM judged GROUP BY file_name
"""


def current_ratings_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that :func:`stream_latest_ratings` maintains in ``folder``."""
    schema = f"{RATINGS_SCHEMA}, event_id bigint"
    return UpsertTable(
        spark, f"{folder}/current_ratings", schema, USER_ITEM_KEY, latest_events
    )


def stream_latest_ratings(
    spark: SparkSession, data: Data, output_dir: str | None = None, **pace: object
) -> DataFrame:
    """Upsert the latest rating for each user-item pair from the feed.

    The result is unaffected by arrival order or duplicate events, so no streaming state is needed.
    """
    job = StreamJob.open(spark, "stream_latest_ratings", output_dir, **pace)
    table = current_ratings_table(spark, job.folder)
    job.run(
        drop_incomplete(job.read(data, "rating_feed")).writeStream.foreachBatch(
            table.upsert
        )
    )
    return table.read()


WINNING_EVENTS_SQL = f"""
SELECT user_id, item_id, rating, ts, event_id FROM rating_feed WHERE {sql.COMPLETE}
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
"""


def stream_route_folds(
    spark: SparkSession, data: Data, output_dir: str | None = None, **pace: object
) -> DataFrame:
    """Append deduplicated ratings to ``folds``, partitioned by user fold: train, validation or test."""
    job = StreamJob.open(spark, "stream_route_folds", output_dir, **pace)
    events_df = drop_null_ratings(job.read_events(data)).filter(
        F.col("user_id").isNotNull()
    )
    folds_df = split_users(events_df).select("event_id", "fold", *RATING_COLUMNS)
    path = table_path(job.folder, "folds")
    job.run(
        folds_df.writeStream.format("parquet").partitionBy("fold").option("path", path)
    )
    return spark.read.schema(folds_df.schema).parquet(path).select(folds_df.columns)


ROUTED_EVENTS_SQL = f"""
SELECT DISTINCT event_id, {sql.user_fold()} AS fold, user_id, item_id, rating, ts
FROM rating_feed WHERE user_id IS NOT NULL AND rating IS NOT NULL
"""
