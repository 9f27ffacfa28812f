"""Double-precision arithmetic on array columns."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(vector_col: str) -> Column:
    """Cast a vector column to double precision."""
    return F.col(vector_col).cast("array<double>")


def array_literal(values: np.ndarray) -> Column:
    """Build one literal from a small vector or matrix, avoiding one expression per element."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), data_type)


def vector_from_expr(template: str, length: int) -> Column:
    """Build a vector from a SQL expression or aggregate, substituting each index for ``{dim}``."""
    elements = ", ".join(template.format(dim=dim) for dim in range(length))
    return F.expr(f"array({elements})").cast("array<double>")


def random_vector(length: int, scale: float, seed: int, *keys: str) -> Column:
    """Generate a uniform random vector between -``scale`` and ``scale``, deterministic per key."""
    dims = F.sequence(F.lit(1), F.lit(length))
    return F.transform(
        dims, lambda dim: F.xxhash64(*keys, dim, F.lit(seed)) * (scale / 2**63)
    )


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two vectors, unrolled so it stays within whole-stage codegen."""
    terms = (
        f"double(get({left}, {dim})) * double(get({right}, {dim}))"
        for dim in range(length)
    )
    return F.expr(" + ".join(terms) or "0D")


def squared_distance(left: str | Column, right: str | Column) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def collect_vector(dim_col: str, value_col: str | Column) -> Column:
    """Aggregate one row per dimension back into a vector."""
    value = F.col(value_col) if isinstance(value_col, str) else value_col
    return F.sort_array(F.collect_list(F.struct(dim_col, value.alias("entry"))))[
        "entry"
    ]
