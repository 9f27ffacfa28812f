"""An exact Jaccard self-join on word shingles, and the classes of near duplicates that it forms.

1. Shingles are ordered rarest first by counts over the whole corpus. Those in one document can
   overlap with nothing, and a set with too many of them is done. Equal sets become one, weighted.
2. Similar sets share a token of their prefixes. Each such token is led by the smallest set that has
   it, and a set goes to the group of each of its few leaders. A pair belongs to the first group in
   which it meets.
3. A set that is very close to its usual leader takes its answers from it: all such sets are
   provably similar to each other. They form a clique whose pairs are never looked at.
4. What remains of a group is joined by :mod:`tasteloom.llm.skip_join`, in tiles of bounded size. A
   tile returns a spanning forest and link counts, never its pairs.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.functions.arrow import to_numpy
from tasteloom.llm.components import connected_components
from tasteloom.llm.corpus import DOCUMENT_KEY, Columns, select_keyed_rows
from tasteloom.llm.frequencies import (
    BLOCK_BYTES,
    DocFrequencyLookup,
    map_with_doc_frequencies,
)
from tasteloom.llm.ragged import RaggedArray
from tasteloom.llm.skip_join import (
    IncrementalOverlaps,
    SkipIndex,
    build_inverted_index,
    min_required_overlap,
    compute_prefix_lengths,
)
from tasteloom.llm.words import distinct, find_words, hash_shingles
from tasteloom.operators.skew import join_dimension, top_per_group
from tasteloom.session import (
    materialize_and_clean_shuffles,
    release_materialized,
    shuffle_partition_count,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# A tile holds two blocks of about this many tokens. Each set counts as at least SET_TOKENS.
BLOCK_TOKENS = 2**18
SET_TOKENS = 2**9


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link and cluster documents with a shingle Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts
    as one shingle, and an empty or null text has no links. Shingles are compared by 64-bit hash.

    Returns one row per document: the ``DOCUMENT_KEY``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component) and ``n_links``. Duplicate rows count as one document,
    rows with the same id but different text are separate documents, and rows with a null id are
    dropped. Block sizes do not affect the result.
    """
    return _cluster_documents(
        docs, shingle_words, threshold, block_tokens, block_bytes
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one document per cluster, the one with the smallest id, preserving all columns.

    Ties on id are broken by text hash. Rows with a null id are excluded from the similarity join,
    but exact duplicates among them are still removed.
    """
    linked = _cluster_documents(docs, shingle_words, threshold).filter(
        F.col("n_links") > 0
    )
    canonical = linked.groupBy("root").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    duplicates = linked.join(
        canonical.select("first.*"), list(DOCUMENT_KEY), "left_anti"
    )
    distinct_docs = top_per_group(select_keyed_rows(docs), DOCUMENT_KEY, ["doc_id"], 1)
    return distinct_docs.join(duplicates, list(DOCUMENT_KEY), "left_anti").select(
        "row.*"
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_tokens: int = BLOCK_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents, adding a ``root`` to distinguish clusters with the same smallest id."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    summaries = materialize_and_clean_shuffles(
        map_with_doc_frequencies(
            docs,
            partial(_build_shingle_sets, shingle_words),
            partial(_summarize_sets, shingle_words, ratio),
            "n_shingles long, digest binary, n_prefix int, tokens array<long>",
            block_bytes,
        )
    )
    sets = materialize_and_clean_shuffles(_deduplicate_sets(summaries))
    members = _with_leaders_and_cliques(sets, ratio)
    edges = materialize_and_clean_shuffles(
        _join_groups(members, ratio, block_tokens).unionByName(_link_cliques(members))
    )
    clusters = _build_clusters(sets, edges)
    result = materialize_and_clean_shuffles(
        join_dimension(summaries.drop("tokens"), clusters, "digest", "left").select(
            *DOCUMENT_KEY,
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "root",
        )
    )
    release_materialized(summaries, sets, members, edges)
    return result


def _build_shingle_sets(width: int, texts: RaggedArray) -> RaggedArray:
    return distinct(hash_shingles(find_words(texts).hashes, width, keep_short=True))


def _summarize_sets(
    width: int, threshold: Fraction, texts: RaggedArray, holders: DocFrequencyLookup
) -> tuple[np.ndarray, Columns]:
    """Return each set's size, digest, prefix length and, unless pruned, its shared tokens.

    Tokens are sorted by ascending document frequency, as looked up with ``holders``.
    """
    sets = _build_shingle_sets(width, texts)
    doc_freqs = holders(sets.values)
    n_prefix = compute_prefix_lengths(
        sets.where(doc_freqs > 1).lengths, sets.lengths, threshold
    )
    token_mask = (doc_freqs > 1) & np.repeat(n_prefix > 0, sets.lengths)
    tokens = sets.where(token_mask)
    sorted_tokens = tokens.values[
        np.lexsort((doc_freqs[token_mask], tokens.owners))
    ].view(np.int64)
    return np.arange(len(texts)), {
        "n_shingles": sets.lengths,
        "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
        "n_prefix": n_prefix,
        "tokens": RaggedArray(sorted_tokens, tokens.offsets).to_lists(),
    }


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct set that could have a link, weighted by its document count."""
    return (
        summaries.filter(F.col("n_prefix") > 0)
        .groupBy("digest", F.col("n_shingles").alias("size"), "n_prefix", "tokens")
        .agg(F.count("*").alias("weight"), F.min("doc_id").alias("first_doc"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _with_leaders_and_cliques(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the sets that share a prefix token, with ``leaders`` and a nullable ``clique``.

    Suppose a set is missing r tokens of a pivot P and has a additional tokens. Two such sets share
    at least |P| - r1 - r2 tokens and their union has at most |P| + a1 + a2. So if each satisfies
    r + t a <= (1 - t) |P| / 2, their similarity is at least t.
    """
    token = F.explode(F.slice("tokens", 1, F.col("n_prefix"))).alias("token")
    postings = sets.select("set_id", token)
    token_stats = postings.groupBy("token").agg(
        F.min("set_id").alias("leader"), F.count("*").alias("n")
    )
    assignments = materialize_and_clean_shuffles(
        join_dimension(postings, token_stats.filter("n > 1").drop("n"), "token")
        .groupBy("set_id")
        .agg(
            F.collect_set("leader").alias("leaders"),
            F.mode("leader", True).alias("pivot"),
        )
    )
    pivots = sets.select(
        F.col("set_id").alias("pivot"), F.col("tokens").alias("pivot_tokens")
    )
    with_pivots = join_dimension(
        sets.join(assignments, "set_id"), pivots, "pivot"
    ).withColumn(
        "common", F.size(F.array_intersect("tokens", "pivot_tokens")).cast("long")
    )
    numer, denom, pivot_size = *threshold.as_integer_ratio(), F.size(
        "pivot_tokens"
    ).cast("long")
    distance = denom * (pivot_size - F.col("common")) + numer * (
        F.col("size") - F.col("common")
    )
    clique = F.when(2 * distance <= (denom - numer) * pivot_size, F.col("pivot")).alias(
        "clique"
    )
    members = materialize_and_clean_shuffles(
        with_pivots.select("set_id", "size", "weight", "tokens", "leaders", clique)
    )
    release_materialized(assignments)
    return members


def _link_cliques(members: DataFrame) -> DataFrame:
    """Return each clique member's representative (``partner``) and in-clique ``links`` count."""
    clique_members = members.filter(F.col("clique").isNotNull())
    totals = clique_members.groupBy("clique").agg(
        F.min("set_id").alias("partner"), F.sum("weight").alias("total")
    )
    links = (F.col("total") - F.col("weight")).alias("links")
    return join_dimension(clique_members, totals, "clique").select(
        "set_id", "partner", links
    )


def _join_groups(
    members: DataFrame, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Find the links outside cliques in each tile, using the schema of :func:`_link_cliques`."""
    tile_key = ("leader", "low", "high")
    return (
        _assign_to_tiles(members, block_tokens)
        .repartition(shuffle_partition_count(members.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            "set_id long, partner long, links long",
        )
    )


def _assign_to_tiles(members: DataFrame, block_tokens: int) -> DataFrame:
    """Split each group into blocks and replicate each set to its block's ``(low, high)`` tiles.

    Sets in the same clique need no comparison, nor do sets that share an earlier group. The largest
    such subgroup (``circle``) by token load gets dedicated blocks, numbered last, which are never
    paired with each other. This keeps the cost linear for large numbers of near-identical sets.
    """
    load = F.greatest(F.col("size"), F.lit(SET_TOKENS))
    first_group = F.array_min("leaders")
    subgroup = F.coalesce(
        "clique", F.when(first_group < F.col("leader"), -1 - first_group)
    )
    grouped = members.withColumn("leader", F.explode("leaders")).withColumn(
        "circle", subgroup
    )
    loads = grouped.groupBy("leader", "circle").agg(F.sum(load).alias("load"))
    subgroup_load = F.when(F.col("circle").isNotNull(), F.col("load")).otherwise(0)
    largest_subgroup = F.max(F.struct(subgroup_load.alias("load"), "circle"))

    def count_blocks(n_tokens: Column) -> Column:
        return F.ceil(n_tokens / block_tokens)

    layouts = loads.groupBy("leader").agg(
        largest_subgroup["circle"].alias("core"),
        count_blocks(largest_subgroup["load"]).alias("n_inner"),
        count_blocks(F.sum("load") - largest_subgroup["load"]).alias("n_outer"),
    )
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    id_hash = F.xxhash64("set_id")
    is_inner = F.col("circle") == F.col("core")
    block = F.when(is_inner, n_outer + F.pmod(id_hash, n_inner)).otherwise(
        F.pmod(id_hash, n_outer)
    )
    last_paired_block = F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    return (
        join_dimension(grouped, layouts.filter(n_outer > 0), "leader")
        .withColumn("block", block)
        .withColumn("met", F.explode(F.sequence(F.lit(0), last_paired_block)))
        .select(
            *("set_id", "size", "weight", "tokens", "clique", "leader", "block"),
            F.least("block", "met").alias("low"),
            F.greatest("block", "met").alias("high"),
            F.filter("leaders", lambda other: other < F.col("leader")).alias(
                "earlier_groups"
            ),
        )
    )


def _to_dense_ids(rows: RaggedArray) -> tuple[RaggedArray, int]:
    unique_values, dense_ids = np.unique(rows.values, return_inverse=True)
    return RaggedArray(dense_ids, rows.offsets), len(unique_values)


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Probe an index of the low block with each set in the high block (possibly the same block)."""
    tile = tile.sort_by([("clique", "ascending"), ("size", "ascending")])
    ids, sizes, weights, blocks, low_blocks, high_blocks = (
        to_numpy(tile[name])
        for name in ("set_id", "size", "weight", "block", "low", "high")
    )
    cliques = to_numpy(tile["clique"].fill_null(-1))
    tokens, n_tokens = _to_dense_ids(RaggedArray.from_lists(tile["tokens"]))
    groups, n_groups = _to_dense_ids(RaggedArray.from_lists(tile["earlier_groups"]))
    group_members = build_inverted_index(groups, n_groups)
    index = SkipIndex(tokens, sizes, np.flatnonzero(blocks == low_blocks), threshold)
    overlaps = IncrementalOverlaps(tokens, n_tokens)
    partners = ids.copy()
    links = np.zeros(len(ids), np.int64)
    is_pending = blocks == low_blocks
    for row in np.flatnonzero(blocks == high_blocks):
        is_pending[row] = False
        is_eligible = is_pending & ((cliques != cliques[row]) | (cliques < 0))
        is_eligible[group_members.take(groups[row]).values] = False
        if not is_eligible.any():
            continue
        candidates = np.flatnonzero(
            is_eligible & (np.bincount(index.probe(row), minlength=len(ids)) > 0)
        )
        min_overlap = min_required_overlap(sizes[row], sizes[candidates], threshold)
        matches = candidates[overlaps.between(row, candidates) >= min_overlap]
        links[row] += weights[matches].sum()
        links[matches] += weights[row]
        roots = np.unique(partners[np.append(matches, row)])
        partners[np.isin(partners, roots[1:])] = roots[0]
    return pa.table({"set_id": ids, "partner": partners, "links": links}).filter(
        links > 0
    )


def _build_clusters(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``root``, ``component_id`` and per-document ``n_links`` for each ``digest``."""
    roots = connected_components(edges.select("set_id", "partner")).toDF(
        "set_id", "root"
    )
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    with_roots = sets.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_doc").alias("component_id")
    )
    n_links = (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    with_links = with_roots.join(link_counts, "set_id", "left")
    return join_dimension(with_links, component_ids, "root").select(
        "digest", "root", "component_id", n_links
    )
