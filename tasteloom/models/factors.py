"""The factor model that every learner produces and every scoring job consumes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteloom.operators.interactions import select_side, union_sides
from tasteloom.sources.sinks import stage_parquet
from tasteloom.sources.tables import Data, read_table


def vector_length(factors: DataFrame) -> int:
    """Return the dimension of a factor table's ``features``, or 0 if the table is empty."""
    first_row = factors.select(F.size("features")).first()
    return first_row[0] if first_row else 0


@dataclass(frozen=True)
class FactorModel:
    """Factor DataFrames keyed by ``user_id`` and ``item_id``, each with features and a bias."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data: Data) -> FactorModel:
        """Load the model from the user_factors and item_factors tables."""
        return cls(
            read_table(spark, data, "user_factors"),
            read_table(spark, data, "item_factors"),
        )

    @classmethod
    def from_sides(cls, vectors: DataFrame) -> FactorModel:
        """Build a model from a table of ``side``, ``raw_id``, ``features`` and optional ``bias``."""
        bias = F.col("bias") if "bias" in vectors.columns else F.lit(0)
        columns = (
            F.col("features").cast("array<float>"),
            bias.cast("float").alias("bias"),
        )
        return cls(
            select_side(vectors, "user", *columns),
            select_side(vectors, "item", *columns),
        )

    def to_sides(self) -> DataFrame:
        """Union the user and item factors into one table; the inverse of :meth:`from_sides`."""
        return union_sides(self.users, self.items)

    def save(self, output_dir: str) -> FactorModel:
        """Write both tables to ``output_dir`` for scoring jobs and return the reloaded model."""
        return FactorModel(
            stage_parquet(self.users, output_dir, "user_factors"),
            stage_parquet(self.items, output_dir, "item_factors"),
        )

    @cached_property
    def rank(self) -> int:
        """The number of latent factors, or 0 if the model has no items."""
        return vector_length(self.items)


# Fits a model to prepared training data, given a rank and a regularization parameter.
Learner = Callable[[int, float], FactorModel]
