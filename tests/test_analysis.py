"""Test sketches, clustering, id encoding, and the auxiliary tables written by analysis jobs."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tasteloom.operators import clusters, interactions
from tasteloom.plans import errors, ingest, matrices, profiles, reports
from tasteloom.sources.tables import read_table, table_path
from tests import properties
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_folder,
    make_df,
    load,
    collect_rows,
)


def evaluate_expression(spark, expression, inputs, data_type):
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [value for (value,) in collect_rows(df.select(expression("value")))]


def test_sketches_stay_within_error_bounds(spark, awkward):
    for data in (awkward, data_folder("sf0.1")):
        properties.check_quantiles(
            profiles.approx_activity_quantiles(spark, data).toPandas(), data
        )
        properties.check_shape_estimate(
            profiles.approx_matrix_shape(spark, data).toPandas(), data
        )


def test_duplicates_only_affect_row_count_in_shape_estimate(spark):
    ratings = read_table(spark, data_folder("sf0.01"), "ratings")
    original_shape = interactions.estimate_shape(ratings).first()
    duplicated_shape = interactions.estimate_shape(
        ratings.union(ratings).repartition(5)
    ).first()
    assert tuple(duplicated_shape) == (2 * original_shape.n_rows, *original_shape[1:])


def test_user_cluster_statistics_match_assignments(spark, awkward):
    properties.check_user_clusters(
        errors.user_clusters(spark, awkward).toPandas(), awkward
    )


def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    vectors = make_df(
        spark, [([1.0, 0.0],)] * 5 + [([2.0, 2.0],)], "features array<float>"
    )
    expected = [([1.0, 0.0], 0, 0.0)] * 5 + [([2.0, 2.0], 1, 0.0)]
    assert_rows(clusters.cluster_vectors(vectors), expected)


def test_empty_clusters_are_reinitialized(spark):
    vectors = make_df(
        spark, [([x],) for x in (0, 1, 10, 11, 30)], "features array<float>"
    )
    with mock.patch.object(clusters, "KMeans") as estimator:
        estimator().fit().clusterCenters.return_value = np.array(
            [[5.0], [500.0], [600.0]]
        )
        assignments = clusters.cluster_vectors(vectors, k=3)
    assert_rows(assignments.select("cluster_id").distinct(), [(0,), (1,), (2,)])


def test_encoding_drops_keeps_or_raises_on_unknown_ids(spark):
    index = interactions.build_id_index(
        make_df(spark, [(7, 2**40, 1.0, 1), (-1, 3, 1.0, 1)])
    )
    ratings = make_df(spark, [(7, 3, 4.0, 1), (8, 3, 4.0, 1)])

    def encode(on_unknown):
        return interactions.encode_interactions(ratings, index, on_unknown).select(
            "user_idx", "item_idx"
        )

    assert_rows(encode("drop"), [(1, 0)])
    assert_rows(encode("keep"), [(1, 0), (None, 0)])
    with pytest.raises(SparkRuntimeException, match="Unknown user_id 8"):
        encode("raise").collect()


def test_encoding_reports_dropped_row_counts(spark, awkward, tmp_path):
    n_encoded = matrices.encode_relevant_heldout(spark, awkward, str(tmp_path)).count()
    report = load(tmp_path, "encoding_report").drop(columns="split").sum()
    heldout = properties.read_complete_rows(awkward, "heldout_ratings")
    assert report.n_relevant == (heldout.rating >= 2).sum()
    assert report.n_dropped == report.n_relevant - n_encoded
    assert report.n_unknown_user > 0 and report.n_unknown_item > 0


def test_accepted_and_rejected_rows_reconcile_with_input(spark, awkward, tmp_path):
    rejected = ingest.validate_ratings(spark, awkward, str(tmp_path))
    accepted = spark.read.parquet(table_path(str(tmp_path), "accepted_ratings"))
    assert_rows(
        accepted.union(rejected.drop("reason")), read_table(spark, awkward, "ratings")
    )
    counts = collect_rows(rejected.groupBy("reason").count())
    counts.append(("accepted", accepted.distinct().count()))
    assert_rows(
        spark.read.parquet(table_path(str(tmp_path), "validation_report")), counts
    )


def test_profile_writes_chart_source_tables(spark, awkward, tmp_path):
    profiles.profile_ratings(spark, awkward, str(tmp_path))
    queries = {
        "user_activity": profiles.USER_ACTIVITY_SQL,
        "item_activity": profiles.ITEM_ACTIVITY_SQL,
        "active_users": profiles.ACTIVE_USERS_SQL,
        "frequent_items": profiles.FREQUENT_ITEMS_SQL,
        "rating_hexbin": profiles.RATING_HEXBIN_SQL,
        "rating_marginals": profiles.RATING_MARGINALS_SQL,
    }
    for name, query in queries.items():
        assert_matches_sql(
            spark.read.parquet(table_path(str(tmp_path), name)), query, awkward
        )


def test_model_comparison_filters_by_rank(spark, awkward):
    expected = reports.compare_models(spark, awkward).filter(F.col("factor_rank") == 10)
    assert not expected.isEmpty()
    assert_rows(reports.compare_models(spark, awkward, rank=10), expected)
