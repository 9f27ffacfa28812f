"""Tests on small datasets with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from tasteloom.plans import errors, evaluation, profiles, reports, scoring
from tests.support import assert_rows, write_tables

JANUARY = datetime(2023, 1, 1)
JUNE = datetime(2023, 6, 1)


@pytest.fixture
def runs(tmp_path):
    tied_scores = [[0.3, 0.6], [0.6, None]]
    durations = [[1.0, 2.0], [3.0]]
    rows = [
        (
            1,
            "als",
            "small",
            JANUARY,
            [20, 5],
            [0.1, 0.01],
            tied_scores,
            tied_scores,
            tied_scores,
            durations,
        ),
        (2, "als", "small", JUNE, [10], [0.1], [[0.1]], [[0.2]], [[0.6]], None),
        (
            3,
            "warp",
            "small",
            None,
            [7, 50],
            [0.5],
            None,
            [[0.4], [0.2, 0.9]],
            None,
            None,
        ),
    ]
    return write_tables(tmp_path, grid_runs=rows + rows[:1])


def test_rating_hexbin_and_marginals(spark, tmp_path):
    # User IDs span 100 and ratings span 28, so x is half the user ID and y equals the rating.
    user_ratings = [
        (0, 0.0),
        (100, 28.0),
        (3, 1.5),
        (4, 1.25),
        (4, 1.25),
        (None, 9.0),
        (7, None),
    ]
    data = write_tables(
        tmp_path, ratings=[(user, 1, rating, 0) for user, rating in user_ratings]
    )
    assert_rows(
        profiles.rating_hexbin(spark, data),
        [(0, 0, 1), (100, 56, 1), (3, 3, 1), (4, 2, 2)],
    )
    marginals_df = profiles.rating_marginals(spark, data)
    user_bins = [
        (0, 0.0, 2.0, 1),
        (1, 2.0, 4.0, 1),
        (2, 4.0, 6.0, 2),
        (49, 98.0, 100.0, 1),
    ]
    rating_bins = [(0, 0.0, 0.56, 1), (2, 1.12, 1.68, 3), (49, 27.44, 28.0, 1)]
    expected = [("user_id", *row) for row in user_bins] + [
        ("rating", *row) for row in rating_bins
    ]
    assert marginals_df.count() == 100
    assert_rows(marginals_df.filter("n_rows > 0"), expected)


def test_activity_skew(spark, tmp_path):
    user_item_pairs = [(1, 9)] * 5 + [(2, 9), (2, 8), (3, None)]
    data = write_tables(
        tmp_path, ratings=[(*pair, None, None) for pair in user_item_pairs]
    )
    user_rows = [
        ("user", 34, 1, 5, 0.625),
        ("user", 67, 1, 2, 0.875),
        ("user", 100, 1, 1, 1.0),
    ]
    item_rows = [("item", 50, 1, 6, 6 / 7), ("item", 100, 1, 1, 1.0)]
    assert_rows(profiles.activity_skew(spark, data), user_rows + item_rows)


def test_warp_triples(spark, tmp_path):
    # Of the nine items, 18 and 11 are the first sampled negatives. They score 1 and 1.5,
    # while the positive item scores 2.
    features = dict.fromkeys(range(10, 19), 0.0) | {10: 1.25, 18: 0.25, 11: 0.75}
    data = write_tables(
        tmp_path,
        train_ratings=[(1, 10, 5.0, 0)] * 2,
        user_factors=[(1, [1.0], 0.5)],
        item_factors=[(item, [feature], 0.25) for item, feature in features.items()],
    )
    assert_rows(
        scoring.warp_triples(spark, data),
        [(1, 10, 11, 2, math.log(4), math.log(4) / 2)],
    )


def test_protocol_comparison(spark, tmp_path):
    data = write_tables(
        tmp_path,
        train_ratings=[(1, 10, 5.0, 0), (2, 11, 3.0, 0)],
        heldout_ratings=[
            (1, item, rating, 0, "test")
            for item, rating in {10: 4, 11: 1, 12: 2}.items()
        ],
        user_factors=[(1, [1.0], 0.0)],
        item_factors=[(item, [1.0], 0.0) for item in (10, 11, 12)],
    )
    expected = [
        ("test", "open", "popularity", 1, 2, 0.02),
        ("test", "open", "factors", 1, 3, 0.03),
        ("test", "masked", "popularity", 1, 0, 0.0),
        ("test", "masked", "factors", 1, 1, 0.01),
    ]
    assert_rows(evaluation.protocol_comparison(spark, data), expected)


def test_paired_differences(spark, tmp_path):
    # The model ranks the only relevant item first for users 1 and 2; it was served at
    # positions 1 and 2, respectively.
    data = write_tables(
        tmp_path,
        heldout_ratings=[(user, 10, 5.0, 0, "test") for user in (1, 2, 3)],
        served_lists=[(1, 1, 10, None), (2, 2, 10, None)],
        user_factors=[(user, [1.0], 0.0) for user in (1, 2, 3)],
        item_factors=[(10, [2.0], 0.0), (11, [1.0], 0.0)],
    )
    result_df = evaluation.paired_model_test(spark, data).filter("metric = 'ap'")
    assert_rows(
        result_df, [("test", "ap", 2, 0.75, 1.0, 0.25, 1, 0, 0.25, -0.24, 0.74)]
    )


def test_error_by_genre(spark, tmp_path):
    data = write_tables(
        tmp_path,
        heldout_ratings=[(1, item, 3.0, 0, "test") for item in (10, 11, 12, 13)],
        movies=[(10, None, " Saga|farce|SAGA"), (11, None, "saga|")],
        user_factors=[(1, [2.0], 9.0)],
        item_factors=[(10, [2.0], 9.0), (11, [-2.0], 9.0), (12, [1.25], 9.0)],
    )
    expected = [
        ("saga", 2, -3.0, 5.0),
        ("farce", 1, 1.0, 1.0),
        ("(none)", 1, -0.5, 0.5),
    ]
    assert_rows(
        errors.error_by_genre(spark, data), [("test", *row) for row in expected]
    )


def test_catalog_coverage(spark, tmp_path):
    data = write_tables(
        tmp_path,
        movies=[(item, None, None) for item in (10, 11, 12)],
        train_ratings=[(1, 10, 3.0, 0)] * 10 + [(1, 11, 3.0, 0)] * 9,
        served_lists=[
            (1, pos, item, None)
            for pos, item in {1: 10, 2: 10, 3: 10, 4: 99, 101: 11}.items()
        ],
    )
    expected = [
        (0, 2, 1, 1, 0.5, 0.25),
        (1, 1, 0, 0, 0.0, 0.0),
        (10, 1, 1, 3, 1.0, 0.75),
    ]
    assert_rows(errors.catalog_coverage(spark, data), expected)


def test_best_settings(spark, runs):
    expected = [
        (1, "als", "small", "composite", 20, 0.01, 0.6),
        (2, "als", "small", "composite", 10, 0.1, 0.3),
        (3, "warp", "small", "precision", 7, 0.5, 0.4),
    ]
    assert_rows(reports.select_best_settings(spark, runs), expected)


def test_results_matrix(spark, runs):
    expected = [
        (1, "seconds", 0.1, 3.0, None, 1.0, None),
        (1, "seconds", 0.01, None, None, 2.0, None),
        (3, "precision", 0.5, None, None, None, 0.2),
    ]
    assert_rows(
        reports.results_matrix(spark, runs).filter("metric = 'seconds' OR run_id = 3"),
        expected,
    )


def test_compare_models(spark, runs):
    assert_rows(
        reports.compare_models(spark, runs),
        [(2, 10, 0.1, "precision", "als_small", 0.2)],
    )
