"""Document fingerprints: bottom-k sketches of word shingles (Broder, 1997), in built-in functions.

A sketch is the sorted array of the k smallest shingle hashes. The sketch of a union follows from
the sketches of its parts, so texts are sketched part by part and groups of texts are merged in
rounds. With fewer than k shingles a sketch is the whole set, and what it estimates is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteloom.llm.corpus import bind_once, select_texts
from tasteloom.operators.skew import top_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_PART = 4096

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


def sketch_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Per row ``doc_id``, its ``sketch`` and the estimated ``n_shingles``, without a shuffle.

    Each row gives one row, also where its id is null or repeated.
    """
    sketched = select_texts(docs).select(
        "doc_id", sketch_text(F.col("text"), k, shingle_words).alias("sketch")
    )
    return sketched.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def sketch_text(
    text: Column,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    part_shingles: int = SHINGLES_PER_PART,
) -> Column:
    """Sketch a text's lower-cased words, which ASCII whitespace separates.

    A text too short for a shingle is one shingle. An empty, blank or null text has an empty sketch.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)

    def of_words(hashes: Column) -> Column:
        n_words = F.size(hashes)
        n_shingles = F.greatest(n_words - shingle_words + 1, F.least(n_words, F.lit(1)))

        def add_part(so_far: Column, first: Column) -> Column:
            def shingle(start: Column) -> Column:
                return F.shiftrightunsigned(
                    F.xxhash64(F.slice(hashes, start, shingle_words)), 1
                )

            starts = F.sequence(first, F.least(first + part_shingles - 1, n_shingles))
            return merge(so_far, F.transform(starts, shingle), k)

        nothing = F.array().cast("array<long>")
        firsts = F.sequence(F.lit(1), n_shingles, F.lit(part_shingles))
        return F.when(n_words > 0, F.aggregate(firsts, nothing, add_part)).otherwise(
            nothing
        )

    return bind_once(F.transform(words, lambda word: F.xxhash64(word)), of_words)


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two sets."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, k)


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """One ``sketch`` per group, such as a source, of all the shingles in it. Null keys are a group.

    Equal hashes are combined, and each task cuts a group to k hashes, before they are shuffled.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    least = top_per_group(hashes.distinct(), ["key"], [F.asc_nulls_last("hash")], k)
    merged = least.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def _sketch_threshold(sketched: Column, k: int) -> Column:
    """The hash up to which a sketch holds all of its set."""
    return F.coalesce(F.get(sketched, k - 1), F.lit(_MAX_HASH))


def _count_at_most(hashes: Column, limit: Column) -> Column:
    return bind_once(
        limit, lambda bound: F.size(F.filter(hashes, lambda value: value <= bound))
    )


def estimate_jaccard(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity on the range of hashes where both sketches are complete.

    Two empty sets are alike.
    """
    limit = F.least(_sketch_threshold(one, k), _sketch_threshold(other, k))
    n_either = _count_at_most(F.array_union(one, other), limit)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(one, other)), n_either), F.lit(1.0)
    )


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the share of the shingles of ``part`` that ``whole`` has too.

    It is 1 for an empty part, and null where the whole is so much larger that the sketches have no
    range of hashes in common.
    """
    n_sampled = _count_at_most(part, _sketch_threshold(whole, k))
    share = F.try_divide(F.size(F.array_intersect(part, whole)), n_sampled)
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def estimate_distinct_count(sketched: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    estimate = (k - 1) * 2.0**63 / (_sketch_threshold(sketched, k).cast("double") + 1)
    return F.when(F.size(sketched) < k, F.size(sketched).cast("double")).otherwise(
        estimate
    )


def to_hex(sketched: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketched, lambda h: F.lpad(F.hex(h), _HEX_DIGITS, "0")), ""
    )


def from_hex(fingerprint: Column) -> Column:
    """The sketch that :func:`to_hex` wrote."""
    digits = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(digits, lambda number: F.conv(number, 16, 10).cast("long"))
