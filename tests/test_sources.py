"""Test CSV parsing, schema validation, and shared directory resolution."""

from __future__ import annotations

import os
from unittest import mock

import pytest

from tasteloom.plans.ingest import ingest_csv
from tasteloom.session import (
    checkpoint,
    materialize,
    release_materialized,
    shared_folder,
    temporary_steps,
)
from tasteloom.sources import files
from tasteloom.sources.sinks import fingerprint
from tasteloom.sources.tables import check_schema, read_table, table_path
from tests.support import assert_rows, make_df

CSV_HEADER = "userId,movieId,rating,timestamp"

# Synthetic, deliberately malformed CSV lines mapped to their expected rows.
CSV_PARSE_CASES = {
    "1,2,3.5,4": (1, 2, 3.5, 4),
    ' +1 ,"002", ".5" ,-4': (1, 2, 0.5, -4),
    "1,2": (1, 2, None, None),
    "1,2,3,5,4,more": (1, 2, 3.0, 5),
    '"1,2",3.,4': (None, None, 3.0, 4),
    '" 1",""2"",1e3,4': (None, None, None, 4),
    "1,12.0,NaN,2019-03-07": (1, None, None, None),
    "9223372036854775807,9223372036854775808,４,4": (2**63 - 1, None, None, 4),
    "1;2;3.5;4": (None, None, None, None),
    ",,,": (None, None, None, None),
    "\t": (None, None, None, None),
    "\x007,8\x00,3,4": (None, None, 3.0, 4),
    CSV_HEADER: (None, None, None, None),
}


def test_ingest_parses_one_row_per_line_and_nulls_invalid_fields(spark, tmp_path):
    (tmp_path / "in/nested").mkdir(parents=True)
    (tmp_path / "in/a.csv").write_text(
        "\n".join([CSV_HEADER, "", *CSV_PARSE_CASES, "   ", "1,2,3.5,4"]), "utf-8"
    )
    (tmp_path / "in/nested/b.csv").write_bytes(b"any,header\r\n7,8,1,9\r\n")
    staged = ingest_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows(staged, [*CSV_PARSE_CASES.values(), (1, 2, 3.5, 4), (7, 8, 1.0, 9)])

    ingest_csv(spark, str(tmp_path / "in/nested"), str(tmp_path / "out"))
    assert_rows(read_table(spark, str(tmp_path / "out"), "ratings"), [(7, 8, 1.0, 9)])


def test_ingest_treats_first_line_as_header_even_if_blank(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n1,2,3,4\n")
    (tmp_path / "b.csv").write_text("1,2,3,4\n1,2,3,4\n")
    (tmp_path / "c.csv").write_text("")
    assert_rows(ingest_csv(spark, str(tmp_path)), [(1, 2, 3.0, 4)] * 2)


def test_ingest_skips_only_header_when_file_spans_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, *(f"{n},1,2.5,3" for n in range(1000))])
    )
    assert_rows(
        ingest_csv(spark, str(tmp_path / "a.csv")),
        [(n, 1, 2.5, 3) for n in range(1000)],
    )


def test_schema_check_reports_type_mismatches_and_missing_columns(spark, tmp_path):
    invalid_df = make_df(
        spark, [(1, "x", 3.0)], "user_id bigint, item_id string, rating float"
    )
    invalid_df.write.parquet(table_path(str(tmp_path), "ratings"))
    with pytest.raises(
        ValueError, match="item_id is string, not bigint; ts is missing"
    ):
        check_schema(spark, str(tmp_path), "ratings")


def test_read_table_raises_on_missing_column(spark, planted):
    table_paths = {"heldout_ratings": table_path(planted, "train_ratings")}
    with pytest.raises(ValueError, match="lacks split"):
        read_table(spark, table_paths, "heldout_ratings")


def test_fingerprint_changes_when_nested_file_is_rewritten_with_same_size(
    spark, tmp_path
):
    part_file = tmp_path / "day=1/part"
    part_file.parent.mkdir()
    part_file.write_text("old")
    os.utime(part_file, (0, 0))
    original_fingerprint = fingerprint(spark, [str(tmp_path)], None)
    part_file.write_text("new")
    assert fingerprint(spark, [str(tmp_path)], None) != original_fingerprint


def test_missing_path_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="heldout_ratings"):
        read_table(spark, {"train_ratings": "somewhere"}, "heldout_ratings")


def mock_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(mock_cluster_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


@pytest.mark.parametrize("cut_lineage", [checkpoint, materialize])
def test_truncated_lineage_survives_source_deletion_and_cache_eviction(
    spark, tmp_path, cut_lineage
):
    (tmp_path / "rows.txt").write_text("a\nb")
    materialized_df = cut_lineage(spark.read.text(str(tmp_path / "rows.txt")))
    (tmp_path / "rows.txt").unlink()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows(materialized_df, [("a",), ("b",)])


def test_temporary_steps_deletes_only_files_materialized_in_context(spark):
    (existing_path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    with temporary_steps(spark):
        (temporary_path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert files.glob_paths(spark, existing_path) and not files.glob_paths(
        spark, temporary_path
    )


def test_release_materialized_deletes_intermediate_files_but_not_inputs(spark, planted):
    materialized_df = materialize(spark.range(1).coalesce(1))
    input_df = read_table(spark, planted, "movies")
    paths = [*materialized_df.inputFiles(), *input_df.inputFiles()]
    release_materialized(materialized_df, input_df)
    assert [bool(files.glob_paths(spark, path)) for path in paths] == [False, True]
