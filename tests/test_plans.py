"""Test that jobs produce scalable physical plans."""

from __future__ import annotations

import re

import pytest
from tasteloom.operators.evaluation import evaluate_popularity
from tasteloom.plans import scoring
from tasteloom.session import checkpoint
from tasteloom.sources.tables import read_split_tables, read_table
from tests.support import final_plan


def compute_popularity_metrics(spark, data):
    return evaluate_popularity(*read_split_tables(spark, data))


def test_factor_tables_are_not_broadcast_when_auto_broadcast_is_disabled(
    spark, configure, planted
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for job in (scoring.predict_ratings, scoring.recommend_unseen):
        assert "Broadcast" not in final_plan(job(spark, planted))
