"""Tests for word vectors, the neural network and the quality classifier's held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tasteloom.llm import jobs, network, quality
from tasteloom.llm.word_vectors import fit_word_vectors, pool_word_vectors
from tasteloom.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, to_ragged_bytes
from tests.support import assert_rows, data_folder, make_df, load


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    rows = [
        (0, f"the {pet} {verb}")
        for pet in ("cat", "dog")
        for verb in ("ran", "slept", "ate")
    ]
    rows += [(0, "buy !!! now"), *EDGE_CASE_ROWS]
    vectors = fit_word_vectors(make_documents_df(spark, rows, 1))
    np.testing.assert_array_equal(
        vectors, fit_word_vectors(make_documents_df(spark, rows, 4))
    )
    cat, dog, noise = pool_word_vectors(
        vectors, to_ragged_bytes(["cat", "dog", "!!!"])
    )[:, : vectors.shape[1]]
    assert cat @ dog == pytest.approx(1) and abs(cat @ noise) < 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    model = network.Network(
        0, 1, *(rng.normal(size=shape) for shape in [(3, 4), 4, 4, 1])
    )

    def compute_loss():
        return np.mean(
            np.logaddexp(0, model.logits(features)) - labels * model.logits(features)
        )

    for name, gradient in model.gradients(features, labels).items():
        base_loss = compute_loss()
        perturbation = rng.normal(0, 1e-8, gradient.shape)
        getattr(model, name)[...] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = network.fit_network(features[:2000], labels[:2000])
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    scored_df = jobs.quality_scores(spark, data_dir)
    labels = load(data_dir, "labels")
    holdout = scored_df.toPandas().merge(labels).query("held_out")
    assert len(holdout) > 50 and np.mean(holdout.predicted == holdout.quality) >= 0.97
    assert np.mean((holdout.score - holdout.quality) ** 2) < 0.02

    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    )
    labels.loc[is_held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "flipped.parquet")
    paths = {
        "documents": table_path(data_dir, "documents"),
        "labels": tmp_path / "flipped.parquet",
    }
    assert_rows(jobs.quality_scores(spark, paths), scored_df)


def test_scores_default_to_one_half_without_valid_labels(spark):
    invalid_labels = [(900, None), (901, 7), (903, 0), (903, 1), (None, 0), (5, 0)]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = make_df(spark, invalid_labels, "doc_id long, quality int")
    model = quality.fit_quality_model(docs_df, labels_df)
    assert_rows(
        quality.score_documents(docs_df, model),
        [(doc_id, 0.5, 1) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert_rows(quality.filter_by_quality(docs_df, model), docs_df)
