"""Tests that versioned tables stay readable, upsert idempotently and delete only owned folders."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tasteloom.plans import ingest, reports
from tasteloom.sources.files import FolderManager
from tasteloom.sources.tables import SCHEMAS, table_path
from tests.support import assert_matches_sql, data_folder

SCHEMA = "key string, n bigint"


def test_repeated_small_upserts_do_not_rewrite_full_snapshot(spark, tmp_path):
    for _ in range(3):
        ingest.ratings_upsert(spark, data_folder("sf0.01"), str(tmp_path))
    assert [path.name for path in tmp_path.glob("*/*-full")] == ["v00000001-full"]


def test_folder_manager_rejects_and_preserves_existing_folder(spark, tmp_path):
    folder_manager = FolderManager(spark)
    with pytest.raises(FileExistsError):
        folder_manager.create(str(tmp_path))
    folder_manager.keep_only(set())
    assert tmp_path.exists()


@pytest.mark.parametrize(
    ("job", "changes", "statement"),
    [
        (ingest.ratings_upsert, "rating_feed", ingest.MERGED_RATINGS_SQL),
        (reports.results_upsert, "grid_runs", reports.NEWEST_RESULTS_SQL),
    ],
    ids=["ratings", "results"],
)
def test_incremental_upserts_with_replay_match_full_merge(
    spark, awkward, tmp_path, job, changes, statement
):
    paths = {name: table_path(awkward, name) for name in SCHEMAS}
    updates = pq.read_table(paths[changes])
    midpoint = len(updates) // 2
    for batch_id, batch in enumerate(
        [updates[midpoint:], updates[:midpoint], updates[midpoint:]]
    ):
        paths[changes] = str(tmp_path / f"part{batch_id}.parquet")
        pq.write_table(batch, paths[changes])
        result_df = job(spark, paths, str(tmp_path / "out"))
    assert_matches_sql(result_df, statement, awkward)
