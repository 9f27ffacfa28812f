"""Tests for bottom-k sketches against exact shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tasteloom.llm import sketches
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    shingle_set,
)
from tests.support import assert_rows, final_plan, make_df


def estimate_pair_similarities(spark, pairs):
    """Return estimated and exact (Jaccard, containment of a in b, shingle count of a) per pair (a, b)."""
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    estimates_df = pairs_df.withColumns(
        {"a": sketches.sketch_text(a), "b": sketches.sketch_text(b)}
    ).select(
        "n",
        sketches.estimate_jaccard(a, b),
        sketches.estimate_containment(a, b),
        sketches.estimate_distinct_count(a),
    )
    exact_metrics = [
        (
            len(x & y) / len(x | y) if x | y else 1,
            len(x & y) / len(x) if x else 1,
            len(x),
        )
        for x, y in (map(shingle_set, pair) for pair in pairs)
    ]
    return np.array(sorted(estimates_df.collect()))[:, 1:], np.array(exact_metrics)


def test_estimates_are_exact_for_small_sets(spark):
    words = random_words(random.Random(0), 200)
    texts = [
        None,
        "",
        "Two words",
        "two\nWORDS",
        " ".join(words[:120]),
        " ".join(words[80:]),
    ]
    np.testing.assert_allclose(
        *estimate_pair_similarities(spark, [(a, b) for a in texts for b in texts])
    )


def test_estimates_are_within_sampling_error_for_large_sets(spark):
    rng, pairs = random.Random(1), []
    for shift in range(0, 3000, 100):
        words = random_words(rng, 7000)
        pairs.append((" ".join(words[:3000]), " ".join(words[shift : shift + 4000])))
    estimates, exact_metrics = estimate_pair_similarities(spark, pairs)
    errors = (estimates - exact_metrics) / [1, 1, 2996]
    assert (np.sqrt(np.mean(errors**2, axis=0)) < [0.05, 0.06, 0.12]).all()


def test_merged_partial_sketches_match_full_text_sketch(spark):
    words = random_words(random.Random(2), 50_000)
    parts = [
        (None, " ".join(words[start : start + 1004]))
        for start in range(0, 50_000, 1000)
    ] + [(1, "")]
    merged_df = sketches.merge_sketches_by_group(
        sketches.sketch_documents(make_documents_df(spark, parts)), ["doc_id"]
    )
    text_col = F.col("text")
    full_sketch, chunked_sketch, round_trip_sketch = (
        make_documents_df(spark, [(0, " ".join(words))])
        .select(
            sketches.sketch_text(text_col, part_shingles=10**6),
            sketches.sketch_text(text_col, part_shingles=77),
            sketches.from_hex(sketches.to_hex(sketches.sketch_text(text_col))),
        )
        .first()
    )
    assert (
        len(full_sketch) == sketches.SKETCH_SIZE
        and full_sketch == chunked_sketch == round_trip_sketch
    )
    assert_rows(merged_df, [(None, full_sketch), (1, [])])


def test_sketches_every_row_without_python_udfs(spark):
    result_df = sketches.sketch_documents(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_rows(
        result_df.drop("sketch"),
        [(doc_id, float(len(shingle_set(t)))) for doc_id, t in EDGE_CASE_ROWS],
    )
    assert not re.search("Python|InArrow|InPandas", final_plan(result_df))
