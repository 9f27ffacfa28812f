"""Test least-squares models against their normal equations and MLlib, and across partitionings."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tasteloom.operators.recommend import predict_ratings
from tasteloom.operators.tiles import cached_tiles
from tasteloom.plans import scoring
from tasteloom.sources.sinks import stage_parquet
from tasteloom.sources.tables import read_table
from tests.properties import read_complete_rows
from tests.support import cleanup_of_writes, load, shuffles_on_disk

SMALL_TILE_CONFIG = {"max_pairs_per_tile": 100}


def test_cached_tiles_removes_shuffle_files_on_exit(spark):
    existing_shuffles = shuffles_on_disk(spark)
    with cached_tiles(spark.range(99).selectExpr("int(id % 3) AS tile"), 3) as tiles:
        assert shuffles_on_disk(spark) - existing_shuffles
    assert not shuffles_on_disk(spark) - existing_shuffles
    assert tiles.count() == 99


def test_staging_recommendations_enables_shuffle_cleanup(spark, awkward, tmp_path):
    with cleanup_of_writes(spark) as cleanup_flags:
        stage_parquet(scoring.recommend_top_k(spark, awkward), str(tmp_path), "lists")
    assert cleanup_flags[-1]
