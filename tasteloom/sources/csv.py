"""Read and parse ratings from CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteloom.functions.fields import parse_rating_fields
from tasteloom.session import collect_as_local_table
from tasteloom.sources.tables import RATING_COLUMNS


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under ``path`` into typed rows, skipping headers and blank lines.

    Fields are mapped by position; missing ones are null and extra ones are ignored. A malformed
    field becomes null without affecting the rest of its row. Quotes never escape a comma, so an
    unmatched quote cannot consume later fields, and large files stay splittable across tasks.

    Spark's CSV reader skips lines of control characters and treats the first non-blank line as the
    header, so the files are read as text and an initial pass locates each file's first line.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
    )
    headers_df = (
        lines_df.filter("file_block_start = 0")
        .groupBy("file_path")
        .agg(F.min("serial"))
    )
    header_ids_df = F.broadcast(
        collect_as_local_table(headers_df.drop("file_path").toDF("serial"))
    )
    data_df = lines_df.join(header_ids_df, "serial", "left_anti").filter(
        F.trim("line_text") != ""
    )
    return _with_fields(data_df).select(*RATING_COLUMNS)


def _with_fields(lines_df: DataFrame) -> DataFrame:
    typed_cols = parse_rating_fields(
        [F.get("fields", i) for i in range(len(RATING_COLUMNS))]
    )
    return lines_df.withColumn("fields", F.split("line_text", ",")).select(
        "*", *typed_cols
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed fields and a ``status`` to raw lines (file_name, line_no, line_text).

    Header and blank lines are ``skipped``, lines of exactly four well-formed fields are ``staged``
    and all others are ``quarantined``.
    """
    is_well_formed = F.size("fields") == len(RATING_COLUMNS)
    for col_name in RATING_COLUMNS:
        is_well_formed &= F.col(col_name).isNotNull()
    status = (
        F.when((F.col("line_no") == 1) | (F.trim("line_text") == ""), "skipped")
        .when(is_well_formed, "staged")
        .otherwise("quarantined")
    )
    return _with_fields(lines_df).withColumn("status", status).drop("fields")
