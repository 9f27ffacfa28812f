"""Tests for minimum-support filters, splits and their persisted output on a small dataset."""

from __future__ import annotations

import pytest

from tasteloom.functions.hashing import hash32, assign_user_fold
from tasteloom.sources.tables import read_table
from tests.datasets import reference_uniform_hash
from tests.support import assert_rows, make_df, load

# Under the default seed, user 4 falls in the train fold, user 2 in validation and user 3 in test.
RATINGS = [
    *[(4, 10, 5.0, 101), (4, 20, 3.0, 102), (4, 30, 4.0, 103), (4, 40, 1.0, 104)],
    *[(2, 10, 4.0, 204), (2, 20, 2.0, 203), (2, 30, 5.0, 202)],
    *[(2, 50, 5.0, 201), (2, 60, 0.5, 205)],
    *[(3, 10, 1.5, 301), (3, 20, 2.5, 302), (3, 30, 3.0, 303), (3, 40, None, 304)],
    *[(1, 10, 2.0, 401), (1, 40, 4.0, 402), (5, 20, None, 501)],
]
SMALL_SPLIT_CONFIG = {"item_support": 2, "user_support": 2, "sample_fraction": 1.0}
EXPECTED_SPLIT_ASSIGNMENTS = [
    *[("train", 4, item) for item in (10, 20, 30, 40)],
    *[("train", 2, 20), ("train", 2, 50), ("train", 3, 20)],
    *[("validation", 2, 10), ("validation", 2, 30), ("test", 3, 10), ("test", 3, 30)],
]


def select_split_assignments(df):
    return df.select("split", "user_id", "item_id")


def test_hash32_uses_md5_of_salt_seed_and_id(spark):
    users_df = make_df(spark, [(1,), (-7,), (None,)], "user_id bigint")
    expected = [
        (3127302314,),
        (int(reference_uniform_hash("split", -7) * 2**32),),
        (None,),
    ]
    assert_rows(users_df.select(hash32("split", 1004, "user_id")), expected)


def test_assign_user_fold_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        assign_user_fold((1, -1, 1))
