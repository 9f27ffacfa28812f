"""End-to-end tests for the jobs and pipeline on full and empty tables."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tasteloom.llm import jobs
from tasteloom.llm.license_templates import TEMPLATES
from tasteloom.sources.tables import table_path
from tests.llm.corpora import (
    make_documents_df,
    library_ids,
    query_table,
    rank_encoder,
    words_of,
)
from tests.support import assert_rows, data_folder, load, collect_rows


@pytest.fixture(scope="module")
def data():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(data):
    return dict(load(data, "documents")[["doc_id", "text"]].itertuples(index=False))


@pytest.fixture(scope="module")
def empty(data, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_table(table_path(data, name))[:0], table_path(empty_dir, name)
        )
    return empty_dir


def check_layout(segments, texts):
    assert set(segments.doc_id) == set(texts)
    for doc_id, doc_segments in segments.sort_values("start").groupby("doc_id"):
        ids = np.array(library_ids(texts[doc_id]) + [0], "<u4")
        assert [0, *doc_segments.length.cumsum()] == [*doc_segments.start, len(ids)]
        assert set(doc_segments.doc_tokens) == {len(ids)}
        assert list(doc_segments.ids_crc32) == [
            zlib.crc32(part) for part in np.split(ids, doc_segments.start[1:])
        ]
    sequence_lengths = segments.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 1020


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (jobs.near_duplicates, jobs.NEAR_DUPLICATE_CLASSES_SQL, "documents"),
        (jobs.embedding_neighbors, jobs.TOP_INNER_PRODUCTS_SQL, "embeddings"),
    ],
    ids=["near duplicates", "embedding neighbors"],
)
def test_jobs_match_reference_sql(spark, data, job, statement, table):
    result_df = job(spark, data)
    expected = query_table(statement, data, table)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_rows(expected))


def test_bpe_round_trip_digests_match_reference(spark, data, texts):
    def compute_digests(text):
        ids = np.array(rank_encoder().encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_rows(
        jobs.bpe_round_trip(spark, data),
        [(doc_id, *compute_digests(t)) for doc_id, t in texts.items()],
    )


def test_token_budget_reports_counts_and_truncation_length(spark, data, texts):
    rows = jobs.token_budget(spark, data).collect()
    assert len(rows) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in rows:
        text = texts[doc_id]
        assert (n_bytes, n_tokens) == (len(text.encode()), len(library_ids(text)))
        assert (
            over_limit
            == (n_tokens > 1024)
            == (len(library_ids(text[: prefix_length + 1])) > 1024)
        )
        assert len(library_ids(text[:prefix_length])) <= 1024


def test_sequence_layout(spark, data, texts):
    check_layout(jobs.sequence_layout(spark, data).toPandas(), texts)


def test_license_scan_matches_substring_search(spark, data, texts):
    expected = [
        (
            doc_id,
            sorted(
                name
                for name in TEMPLATES
                if any(template in text for template in TEMPLATES[name])
            ),
        )
        for doc_id, text in texts.items()
    ]
    assert any(names for _, names in expected)
    assert_rows(jobs.license_scan(spark, data).drop("matches"), expected)


@pytest.mark.parametrize(
    ("job", "split"),
    [(jobs.line_dedup, str.splitlines), (jobs.substring_dedup, words_of)],
    ids=["lines", "words"],
)
def test_dedup_jobs_report_accurate_removal_counts(spark, data, texts, job, split):
    rows = job(spark, data).collect()
    assert len(rows) == len(texts) and 20 < sum(row[2] > 0 for row in rows) < 300
    for doc_id, text, n_spans, n_removed, *_ in rows:
        assert len(split(text)) + n_removed == len(split(texts[doc_id]))
        assert (n_spans == 0) == (text == texts[doc_id])
