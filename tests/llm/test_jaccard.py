"""Tests for the Jaccard similarity join against a brute-force reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tasteloom.functions.arrow import lengths_to_offsets
from tasteloom.llm import jaccard
from tasteloom.llm.components import connected_components
from tasteloom.llm.ragged import RaggedArray
from tasteloom.llm.skip_join import IncrementalOverlaps, SkipIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    random_words,
    shingle_set,
)
from tests.support import assert_rows, make_df


def compare_all_pairs(rows, width=5, threshold=Fraction(3, 4)):
    """Return (doc ID, shingle count, component ID, link count) for each distinct document."""
    distinct_rows = {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }
    docs = [(doc_id, shingle_set(text, width)) for doc_id, text in distinct_rows]
    clusters = [{n} for n in range(len(docs))]
    link_counts = [0] * len(docs)
    for (i, (_, a)), (j, (_, b)) in combinations(enumerate(docs), 2):
        if a and len(a & b) >= threshold * len(a | b):
            link_counts[i], link_counts[j], merged = (
                link_counts[i] + 1,
                link_counts[j] + 1,
                clusters[i] | clusters[j],
            )
            for member in merged:
                clusters[member] = merged
    return [
        (doc_id, len(shingles), min(docs[n][0] for n in cluster), n_links)
        for (doc_id, shingles), cluster, n_links in zip(docs, clusters, link_counts)
    ]


def to_ragged_sets(sets):
    return RaggedArray(
        np.concatenate(sets), lengths_to_offsets([len(tokens) for tokens in sets])
    )


def test_clusters_match_brute_force_for_duplicates_chains_and_boilerplate(spark):
    rng = random.Random(0)
    base_words, boilerplate, chain_words = (
        random_words(rng, n) for n in (120, 30, 400)
    )
    texts = [
        apply_random_edits(rng, base_words, rng.choice([0, 1, 1, 2, 3, 4, 6]))
        for _ in range(150)
    ]
    texts += [boilerplate + random_words(rng, rng.randrange(15)) for _ in range(60)]
    texts += [chain_words[start : start + 60] for start in range(0, 300, 6)]
    short_doc = random_words(rng, 8)
    texts += [
        short_doc,
        short_doc[:7],
        short_doc[:6],
        ["Two", "WORDS"],
        ["two\t\nwords"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_ROWS
    result_df = jaccard.find_near_duplicate_clusters(
        make_documents_df(spark, rows),
        block_tokens=20 * jaccard.SET_TOKENS,
        block_bytes=60_000,
    )
    assert_rows(result_df.drop("text_key"), compare_all_pairs(rows))


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(3, 4)], ids=str)
def test_clusters_match_brute_force_for_small_vocabulary(spark, threshold):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 12))))
        for doc_id in range(220)
    ]
    docs_df = make_documents_df(spark, rows)
    block_tokens = 25 * jaccard.SET_TOKENS
    result_df = jaccard.find_near_duplicate_clusters(
        docs_df, 1, float(threshold), block_tokens
    )
    assert_rows(result_df.drop("text_key"), compare_all_pairs(rows, 1, threshold))


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    words = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, words, 1))) for doc_id in (7, 3, 5)
    ] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, rows)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), {rows[1], *EDGE_CASE_ROWS})


def test_dedup_keeps_one_row_per_cluster_with_duplicate_ids(spark):
    rng = random.Random(3)
    originals = [random_words(rng, 200) for _ in range(2)]
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, words, 1)))
        for words in originals
        for doc_id in (1, 1, 1, 2)
    ]
    deduped_rows = jaccard.drop_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    assert [row.doc_id for row in deduped_rows] == [1, 1]
    assert not shingle_set(deduped_rows[0].text) & shingle_set(deduped_rows[1].text)


def test_tiling_avoids_self_join_within_large_clique(spark):
    schema = "set_id long, size long, weight long, tokens array<long>, leaders array<long>, clique long"
    rows = [(set_id, 9, 1, [], [0], 0) for set_id in range(500)] + [
        (500, 9, 1, [], [0], None)
    ]
    tiled_df = jaccard._assign_to_tiles(
        make_df(spark, rows, schema), 10 * jaccard.SET_TOKENS
    )
    tile_sizes = tiled_df.groupBy("low", "high").count().toPandas()["count"]
    # The set outside the clique is paired with its own block and the 50 clique blocks.
    # Each clique member is assigned to only one tile.
    assert (
        len(tile_sizes) == 51 and tile_sizes.sum() == 500 + 51 and tile_sizes.max() < 30
    )


def test_skip_index_applies_positional_filter():
    sets = to_ragged_sets(
        [[2, *range(10, 21)], [2, *range(10, 21)], [0, 1, 2, *range(30, 39)], [2, 40]]
    )
    index = SkipIndex(sets, sets.lengths, np.array([1, 2, 3]), Fraction(3, 4))
    assert set(index.probe(0)) == {1}


def test_incremental_overlaps_reuse_anchor_for_similar_sets():
    rng = np.random.default_rng(0)
    sets = [rng.permutation(100)[:95] for _ in range(20)] + [np.arange(90, 140)]
    overlaps = IncrementalOverlaps(to_ragged_sets(sets), 140)
    for row, tokens in enumerate(sets):
        candidates = rng.permutation(len(sets))[:9]
        assert overlaps.between(row, candidates).tolist() == [
            len({*tokens} & {*sets[n]}) for n in candidates
        ]
    assert overlaps.n_anchors == 2


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 300)
    ]
    assert_rows(connected_components(make_df(spark, edges, "a long, b long")), expected)
