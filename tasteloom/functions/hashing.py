"""Deterministic sampling by hashing ids, independent of partitioning, row order and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed for all sampling, and the fractions of users in the train, validation and test folds.
DEFAULT_SEED = 1004
FOLD_WEIGHTS = (0.6, 0.2, 0.2)


def hash32(salt: str, seed: int | Column, *keys: str) -> Column:
    """Return the first 32 bits of the MD5 of ``salt:seed:key[:key...]``; null if a key is null."""
    parts = [F.lit(f"{salt}:"), F.lit(seed).cast("string")]
    for key in keys:
        parts += [F.lit(":"), F.col(key).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("long")


def uniform_hash(salt: str, seed: int | Column, *keys: str) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts give independent values."""
    return hash32(salt, seed, *keys) / float(2**32)


def assign_user_fold(
    weights: tuple[float, float, float] = FOLD_WEIGHTS,
    seed: int | Column = DEFAULT_SEED,
) -> Column:
    """Assign each ``user_id`` to train, validation or test, in proportion to ``weights``."""
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Fold weights must be non-negative and not all zero, got {weights}"
        )
    train_fraction, validation_fraction, _ = (
        weight / sum(weights) for weight in weights
    )
    user_hash = uniform_hash("split", seed, "user_id")
    return (
        F.when(user_hash < train_fraction, "train")
        .when(user_hash < train_fraction + validation_fraction, "validation")
        .otherwise("test")
    )
