"""A baseline rating model with additive user and item biases.

User-item pairs are partitioned once by user and once by item, with hot keys salted to limit skew.
After that, only biases and partial sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.models.least_squares import weigh_pairs
from tasteloom.operators.interactions import OTHER_SIDE, union_sides
from tasteloom.operators.skew import HOT_GROUP_ROW_THRESHOLD, join_dimension
from tasteloom.operators.tiles import tile_count
from tasteloom.session import cached, materialize

SWEEPS = 10
DAMPING = 10.0
SWEEPS_PER_CHECKPOINT = 2
MIN_PAIRS_PER_TASK = 100_000
MAX_PAIRS_PER_TASK = 10_000_000


def _repartition_with_salt(
    pairs: DataFrame, side: str, rows_per_salt: int, n_partitions: int
) -> DataFrame:
    """Repartition pairs by the id of ``side`` and a salt column ``piece`` that splits hot keys."""
    key = f"{side}_id"
    n_salts = F.ceil(F.count("*") / rows_per_salt).alias("n_pieces")
    hot_keys = pairs.groupBy(key).agg(n_salts).filter("n_pieces > 1")
    salt = F.expr(
        f"pmod(xxhash64({OTHER_SIDE[side]}_id), coalesce(n_pieces, 1)) AS piece"
    )
    salted = join_dimension(pairs, hot_keys, key, "left").select(*pairs.columns, salt)
    return salted.repartition(n_partitions, key, "piece")


def fit_biases(
    train: DataFrame,
    sweeps: int = SWEEPS,
    damping: float = DAMPING,
    rows_per_salt: int = HOT_GROUP_ROW_THRESHOLD,
) -> DataFrame:
    """Fit rating = global mean + item bias + user bias; return side, raw_id, n_ratings and bias.

    Each sweep updates all item biases, then all user biases, as sum(residuals) / (row count +
    ``damping``). Damping shrinks the bias of ids with few ratings towards 0.
    """
    if sweeps < 1:
        raise ValueError("A fit needs at least one sweep")
    pairs = materialize(weigh_pairs(train))
    n_pairs, mean = pairs.selectExpr(
        "count(*)", "zeroifnull(sum(target) / sum(weight))"
    ).first()
    n_partitions = tile_count(
        train.sparkSession, n_pairs, MIN_PAIRS_PER_TASK, MAX_PAIRS_PER_TASK
    )

    residual = F.col("target") - F.col("weight") * (mean + F.col("bias"))
    bias_aggs = (
        F.sum("weight").cast("long").alias("n_ratings"),
        (F.sum(residual) / (F.sum("weight") + damping)).alias("bias"),
        F.ceil(F.count("*") / rows_per_salt).alias("n_pieces"),
    )

    def update_biases(
        side: str, salted: DataFrame, fixed_biases: DataFrame
    ) -> DataFrame:
        join_key = f"{OTHER_SIDE[side]}_id"
        replicated = fixed_biases.selectExpr(
            join_key, "explode(sequence(0, n_pieces - 1)) AS piece", "bias"
        )
        joined = salted.join(replicated.hint("shuffle_hash"), [join_key, "piece"])
        return joined.groupBy(f"{side}_id").agg(*bias_aggs)

    with (
        cached(
            _repartition_with_salt(pairs, "user", rows_per_salt, n_partitions)
        ) as by_user,
        cached(
            _repartition_with_salt(pairs, "item", rows_per_salt, n_partitions)
        ) as by_item,
    ):
        item_biases = (
            pairs.withColumn("bias", F.lit(0.0)).groupBy("item_id").agg(*bias_aggs)
        )
        for sweep in range(2, sweeps + 1):
            item_biases = update_biases(
                "item", by_user, update_biases("user", by_item, item_biases)
            )
            if sweep % SWEEPS_PER_CHECKPOINT == 0 or sweep == sweeps:
                item_biases = materialize(item_biases)
        return materialize(
            union_sides(update_biases("user", by_item, item_biases), item_biases).drop(
                "n_pieces"
            )
        )
