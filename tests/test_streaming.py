"""Tests that streaming results match batch results across batch sizes, input order and restarts."""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tasteloom.sources.tables import SCHEMAS, read_table, table_path
from tasteloom.streaming import activity, ingest, monitors
from tasteloom.streaming.runner import deduplicate_stream
from tests.support import assert_matches_sql, load

STREAMING_CASES = [
    (ingest.stream_ingest_csv, ingest.LINE_COUNTS_SQL),
    (ingest.stream_latest_ratings, ingest.WINNING_EVENTS_SQL),
    (ingest.stream_route_folds, ingest.ROUTED_EVENTS_SQL),
    (activity.stream_daily_activity, activity.DAILY_ACTIVITY_SQL),
    (activity.stream_popular_items, activity.CURRENT_TOP_ITEMS_SQL),
    (activity.stream_user_support, activity.NEWLY_ELIGIBLE_USERS_SQL),
    (monitors.stream_prediction_error, monitors.DAILY_ERROR_SQL),
    (monitors.stream_served_precision, monitors.SERVED_PRECISION_SQL),
]


class MicroBatchSource:
    """File source that randomly splits each streaming table into three files written on demand."""

    def __init__(self, data: str, source_dir: Path) -> None:
        self.paths = {name: table_path(data, name) for name in SCHEMAS}
        self._files = [[], [], []]
        for name in ("rating_feed", "rating_lines"):
            table = pq.read_table(self.paths[name])
            indices = random.Random(5).sample(range(len(table)), len(table))
            (source_dir / name).mkdir()
            self.paths[name] = str(source_dir / name)
            for part, files in enumerate(self._files):
                files.append(
                    (
                        table.take(indices[part::3]),
                        source_dir / name / f"{part}.parquet",
                    )
                )

    def deliver(self, n_files: int) -> None:
        for _ in range(n_files):
            for table, path in self._files.pop():
                pq.write_table(table, path)


@pytest.mark.parametrize(
    ("job", "statement"),
    STREAMING_CASES,
    ids=[job.__name__ for job, _ in STREAMING_CASES],
)
def test_stream_matches_batch_result_after_replay_and_new_files(
    spark, configure, awkward, tmp_path, job, statement
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    source = MicroBatchSource(awkward, tmp_path)
    output = tmp_path / "out"
    source.deliver(1)
    job(spark, source.paths, str(output))

    # Simulate a failure after the tables are written but before Spark commits the micro-batch.
    (commit_file,) = output.glob("checkpoints/*/commits/0")
    commit_file.unlink()
    commit_file.with_name(".0.crc").unlink(missing_ok=True)
    source.deliver(2)
    assert_matches_sql(
        job(spark, source.paths, str(output), files_per_batch=1), statement, awkward
    )
    assert {path.name for path in output.glob("checkpoints/*/commits/[0-9]")} == {
        "0",
        "1",
        "2",
    }


def test_processes_late_file_with_old_modification_time(spark, awkward, tmp_path):
    source = MicroBatchSource(awkward, tmp_path)
    output = str(tmp_path / "out")
    source.deliver(2)
    ingest.stream_latest_ratings(spark, source.paths, output)
    source.deliver(1)
    os.utime(tmp_path / "rating_feed/0.parquet", (10**9, 10**9))
    result_df = ingest.stream_latest_ratings(spark, source.paths, output)
    assert_matches_sql(result_df, ingest.WINNING_EVENTS_SQL, awkward)


def test_ingested_lines_are_staged_or_quarantined(spark, awkward, tmp_path):
    source = MicroBatchSource(awkward, tmp_path)
    output = str(tmp_path / "out")
    source.deliver(3)
    counts = ingest.stream_ingest_csv(
        spark, source.paths, output, files_per_batch=2
    ).toPandas()
    assert (
        read_table(spark, output, "ratings").dropna().count() == counts.n_staged.sum()
    )
    quarantined = load(output, "quarantine").merge(
        load(awkward, "rating_lines"), validate="1:1"
    )
    assert len(quarantined) == counts.n_quarantined.sum()


def test_processing_time_trigger_picks_up_new_files(spark, awkward, tmp_path):
    source = MicroBatchSource(awkward, tmp_path)
    output = str(tmp_path / "out")
    with ThreadPoolExecutor(1) as pool:
        job = ingest.stream_latest_ratings
        future = pool.submit(job, spark, source.paths, output, interval="1 second")
        while not spark.streams.active and not future.done():
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            source.deliver(3)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), ingest.WINNING_EVENTS_SQL, awkward)


def test_hot_key_is_pre_deduplicated_before_state_store(spark, tmp_path):
    events_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS event_id")
    events_df.coalesce(1).write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(events_df.schema).parquet(str(tmp_path / "in"))
    writer = deduplicate_stream(stream_df, ["event_id"]).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsTotal == 20_001
        and state.customMetrics["numDroppedDuplicateRows"] < 5
    )
