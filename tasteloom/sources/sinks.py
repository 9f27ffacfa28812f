"""Parquet sinks, and completion markers that let a restarted job skip finished stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tasteloom.session import dropping_shuffles, new_folder
from tasteloom.sources import files
from tasteloom.sources.tables import table_path

log = logging.getLogger(__name__)

SPLIT_NAMES = ("train", "validation", "test")


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path on shared storage."""
    folder = str(output_dir).rstrip("/") if output_dir else new_folder(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def stage_parquet(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Write ``df`` to ``table_name`` in ``folder`` in overwrite mode, and read it back."""
    path = table_path(folder, table_name)
    with dropping_shuffles(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(summary_df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Write a small summary table and log its rows."""
    staged_df = stage_parquet(summary_df, folder, table_name)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", table_name, staged_df.toArrow().to_pylist())
    return staged_df


def write_splits(splits_df: DataFrame, folder: str) -> DataFrame:
    """Write train, validation and test as partitions of one table, and read it back.

    All three are overwritten in a single pass. Empty splits also get a partition folder.
    """
    spark = splits_df.sparkSession
    path = table_path(folder, "splits")
    writer = splits_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("split").parquet(path)
    for split_name in SPLIT_NAMES:
        if not files.glob_paths(spark, f"{path}/split={split_name}"):
            splits_df.drop("split").limit(0).write.parquet(f"{path}/split={split_name}")
    return spark.read.schema(splits_df.schema).parquet(path).select(splits_df.columns)


def split_paths(folder: str) -> dict[str, str]:
    """Return the paths of the splits in ``folder`` as inputs for training and scoring jobs."""
    path = table_path(folder, "splits")
    return {
        "train_ratings": f"{path}/split=train",
        "heldout_ratings": f"{path}/split={{validation,test}}",
    }


def fingerprint(
    spark: SparkSession, input_paths: Sequence[str], settings: object
) -> str:
    """Return a SHA-256 digest of a stage's input file metadata and settings."""
    file_metadata = [files.list_file_metadata(spark, path) for path in input_paths]
    return hashlib.sha256(repr((file_metadata, settings)).encode()).hexdigest()


def run_once(
    spark: SparkSession, folder: str, digest: str, build_fn: Callable[[], object]
) -> None:
    """Call ``build_fn`` to populate ``folder``, unless its completion marker matches ``digest``."""
    marker_path = f"{folder}/_FINISHED"
    stored_digest = files.read_text(spark, marker_path)
    if stored_digest == digest:
        log.info("Reusing %s", folder)
        return
    if stored_digest:
        files.write_text(spark, marker_path, "")
    build_fn()
    files.write_text(spark, marker_path, digest)
