"""Session configuration, and shared storage so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary, WeakSet, proxy

from pyspark.sql import DataFrame, SparkSession

from tasteloom.sources.files import FolderManager

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that the jobs rely on, applied to any session that has not set them explicitly.
JOB_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM runs longer methods in slow interpreted mode; a few dot products can reach this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Duplicates can arrive arbitrarily late, so event ids never expire: use disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_configured_sessions: WeakSet[SparkSession] = WeakSet()
_materialized_folders: WeakKeyDictionary[SparkSession, FolderManager] = (
    WeakKeyDictionary()
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def apply_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``JOB_DEFAULTS`` the session has not set. Called when a named table is read."""
    if spark not in _configured_sessions:
        for key, value in JOB_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _configured_sessions.add(spark)
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; the master comes from the deployment."""
    builder = SparkSession.builder.appName(app_name)
    return apply_job_defaults(
        builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that must not coalesce, at least one per core."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out and get a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tasteloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/tasteloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with an eager checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _get_folder_manager(spark: SparkSession) -> FolderManager:
    return _materialized_folders.setdefault(spark, FolderManager(proxy(spark)))


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet in the shared folder and reading it back.

    Unlike a checkpoint, this gives the planner accurate size statistics, so later joins broadcast
    a small aggregate of a large table instead of shuffling the large table.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    _get_folder_manager(spark).create(path)
    rows.write.parquet(path, mode="append", compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise, shuffle files accumulate across actions until garbage collection runs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and clean up the upstream shuffle files."""
    with dropping_shuffles(rows.sparkSession):
        return materialize(rows)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed; ignore other DataFrames."""
    for df in dfs:
        if df in _materialized_paths:
            _get_folder_manager(df.sparkSession).remove(_materialized_paths.pop(df))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit; write final results before then."""
    existing_paths = _get_folder_manager(spark).paths
    try:
        yield
    finally:
        _get_folder_manager(spark).keep_only(existing_paths)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for iterative use, preserving partitioning; lost partitions are recomputed.

    Upstream shuffle files are cleaned up on exit so they do not accumulate across loops.
    """
    rows = rows.persist()
    try:
        with dropping_shuffles(rows.sparkSession):
            rows.count()
        rdd = rows.rdd
        # Traverse the lineage, since Spark only cleans up dependencies it has already resolved.
        rdd.toDebugString()
        yield rows
    finally:
        rows.unpersist()
    rdd.cleanShuffleDependencies(blocking=True)


def collect_as_local_table(df: DataFrame) -> DataFrame:
    """Collect a result of bounded size to the driver once and return it as a local DataFrame."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
