"""Test ranking metrics against hand-computed values and MLlib."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import RankingEvaluator

from tasteloom.operators import evaluation
from tests.support import assert_rows, make_df, collect_rows

RANKING_SCHEMA = "recommended array<bigint>, truth array<bigint>"


@pytest.mark.parametrize(
    ("recommended", "truth", "expected"),
    [
        ([10, 20, 30], [10, 30], (2 / 3, 0.833333, 0.919721)),
        ([10, 20, 30, 40], [30, 40, 50, 60], (1 / 3, 0.111111, 0.234639)),
        ([10, 20], [20], (1 / 3, 0.5, 0.630930)),
        ([10, 20, 20], [20], (1 / 3, 0.5, 0.630930)),
        ([10, 20, 30], [40], (0, 0, 0)),
        ([10, 20, 30], [], (0, 0, 0)),
        ([], [10], (0, 0, 0)),
    ],
)
def test_ranking_metrics_for_single_list(spark, recommended, truth, expected):
    scored = evaluation.score_lists(
        make_df(spark, [(recommended, truth)], RANKING_SCHEMA), k=3
    )
    (metrics,) = collect_rows(scored.select(evaluation.user_metric_names(3)))
    assert metrics == pytest.approx(expected, abs=1e-6)


def test_mean_metrics_match_mllib(spark):
    rng = random.Random(3)
    rows = [
        [rng.sample(range(40), rng.randrange(1, 25)) for _ in range(2)]
        for _ in range(200)
    ]
    rankings = make_df(spark, rows, RANKING_SCHEMA)
    mllib_input = rankings.select(
        *(rankings[name].cast("array<double>") for name in rankings.columns)
    )
    evaluator = RankingEvaluator(predictionCol="recommended", labelCol="truth", k=10)
    expected = [
        evaluator.setMetricName(name).evaluate(mllib_input)
        for name in ("precisionAtK", "meanAveragePrecisionAtK", "ndcgAtK")
    ]
    means = evaluation.mean_scores(evaluation.score_lists(rankings, 10), 10, by=[])
    assert_rows(means, [(200, *expected)])


def test_ground_truth_counts_duplicates_toward_k_and_breaks_ties_by_lowest_item_id(
    spark,
):
    rows = [
        (1, 9, 5.0, 1),
        (1, 9, 5.0, 2),
        (1, None, 5.0, 3),
        (1, 8, 4.0, 4),
        (1, 7, 4.0, 5),
    ]
    assert_rows(
        evaluation.build_truth_sets(make_df(spark, rows), k=3, by=[]), [(1, [7, 9], 2)]
    )


def test_served_hits_preserve_original_positions(spark):
    served_rows = [(1, 2, 10), (1, 5, 20), (1, 7, 10), (1, 11, 30), (2, 11, 10)]
    served = make_df(spark, served_rows, "user_id bigint, pos int, item_id bigint")
    truth_rows = [(user, [10, 20, 30]) for user in (1, 2, 3)]
    truth = make_df(spark, truth_rows, "user_id bigint, truth array<bigint>")
    hits = evaluation.served_hits(served, truth, k=10).select("user_id", "hits")
    assert_rows(hits, [(1, [2, 5]), (2, [])])
