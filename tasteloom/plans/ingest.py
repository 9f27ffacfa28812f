"""Jobs that ingest, validate and deduplicate ratings to one current row per user and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteloom.operators import cleaning
from tasteloom.plans import sql_parts as sql
from tasteloom.sources.csv import read_ratings_csv
from tasteloom.sources.sinks import output_folder, stage_parquet, write_report
from tasteloom.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA, Data, read_table
from tasteloom.sources.versioned import UpsertTable


def ingest_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Stage CSV files with headers as the Parquet table ``ratings`` and return the staged table."""
    folder = output_folder(spark, output_dir, "ingest_csv")
    return stage_parquet(read_ratings_csv(spark, csv_path), folder, "ratings")


def validate_ratings(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Validate a ratings export and return rejected rows with their first matching ``reason``.

    Writes valid rows to ``accepted_ratings``, rejected rows to ``quarantine``, and row counts per
    reason to ``validation_report``.
    """
    folder = output_folder(spark, output_dir, "validate_ratings")
    validation = cleaning.validate(read_table(spark, data, "ratings"))
    stage_parquet(validation.accepted, folder, "accepted_ratings")
    write_report(validation.counts, folder, "validation_report")
    return stage_parquet(validation.rejected, folder, "quarantine")


REJECTED_RATINGS_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user'
               WHEN item_id IS NULL THEN 'missing_item'
               WHEN rating IS NULL THEN 'missing_rating'
               WHEN rating NOT BETWEEN 0.5 AND 5 OR rating * 2 <> floor(rating * 2) THEN 'off_scale'
               WHEN ts IS NULL OR ts <= 0 THEN 'bad_time'
               WHEN row_number() OVER (PARTITION BY user_id, item_id, rating, ts) > 1 THEN 'repeat'
          END AS reason
FROM ratings QUALIFY reason IS NOT NULL
"""


def latest_ratings(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate an export to the latest rating per user and item, as the models expect."""
    return cleaning.latest_per_pair(read_table(spark, data, "ratings"))


LATEST_RATINGS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_rows
FROM ratings WHERE {sql.COMPLETE}
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""


def merged_ratings_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the target table of :func:`ratings_upsert` in ``folder``."""
    schema = f"{RATINGS_SCHEMA}, event_id bigint, outcome string"
    path = f"{folder}/merged_ratings"
    return UpsertTable(
        spark, path, schema, cleaning.USER_ITEM_KEY, cleaning.merge_ratings
    )


def ratings_upsert(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating feed into a table keyed by user and item, and return the table.

    The first run loads the table from the export. The latest rating per key is retained, and
    ``outcome`` records whether the row was inserted, updated or kept. The upsert is idempotent,
    and the previous version of the table stays readable until it completes.
    """
    table = merged_ratings_table(
        spark, output_folder(spark, output_dir, "ratings_upsert")
    )
    if not table.exists():
        export_df = cleaning.drop_incomplete(read_table(spark, data, "ratings"))
        null_event_id = F.lit(None).cast("long")
        table.upsert(
            export_df.withColumns({"event_id": null_event_id, "outcome": F.lit("kept")})
        )
    feed_df = cleaning.drop_incomplete(read_table(spark, data, "rating_feed"))
    table.upsert(
        feed_df.select(*RATING_COLUMNS, "event_id", F.lit("inserted").alias("outcome"))
    )
    return table.read()


MERGED_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts, event_id,
       CASE WHEN NOT bool_or(event_id IS NULL) OVER (PARTITION BY user_id, item_id) THEN 'inserted'
            WHEN event_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)
WHERE {sql.COMPLETE}
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
"""
