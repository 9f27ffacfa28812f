"""Aggregations for a joint density plot: hexbin counts and marginal histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hexagons along the x-axis, and number of bins per marginal histogram.
GRID_SIZE = 50
HISTOGRAM_BINS = 50


class Axis(NamedTuple):
    """A plotted column and the range of its values."""

    column: str
    low: float
    high: float

    def scaled(self, length: int) -> Column:
        """Min-max scale the column to [0, ``length``]; return 0 if the column is constant."""
        if self.high == self.low:
            return F.lit(0.0)
        return (
            length
            * (F.col(self.column).cast("double") - self.low)
            / (self.high - self.low)
        )


def _filter_plottable_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def compute_axis_ranges(df: DataFrame, *columns: str) -> list[Axis]:
    """Compute each column's min and max over the rows where all ``columns`` are non-null."""
    range_exprs = (
        F.array(F.min(column), F.max(column)).cast("array<double>")
        for column in columns
    )
    bounds = _filter_plottable_rows(df, columns).agg(*range_exprs).first()
    return [
        Axis(name, low or 0.0, high or 0.0)
        for name, (low, high) in zip(columns, bounds)
    ]


def hexbin_density(
    df: DataFrame, x_axis: Axis, y_axis: Axis, gridsize: int = GRID_SIZE
) -> DataFrame:
    """Count rows per hexagonal cell; ``cell_x`` and ``cell_y`` are twice its centre's coordinates.

    Hexagon centres form two interleaved lattices, on integer and half-integer coordinates. Each row
    is assigned to the nearer of its two candidate centres; ties go to the half-integer lattice.
    """
    x, y = F.col("x"), F.col("y")

    def squared_distance_to(centre_x: Column, centre_y: Column) -> Column:
        return (x - centre_x) * (x - centre_x) + 3 * ((y - centre_y) * (y - centre_y))

    def to_cell_index(coordinate: Column) -> Column:
        doubled = F.when(F.col("on_whole"), 2 * F.rint(coordinate))
        return doubled.otherwise(2 * F.floor(coordinate) + 1).cast("int")

    on_int_lattice = squared_distance_to(F.rint(x), F.rint(y)) < squared_distance_to(
        F.floor(x) + 0.5, F.floor(y) + 0.5
    )
    points = _filter_plottable_rows(df, [x_axis.column, y_axis.column]).select(
        x_axis.scaled(gridsize).alias("x"),
        y_axis.scaled(int(gridsize / math.sqrt(3))).alias("y"),
    )
    return (
        points.withColumn("on_whole", on_int_lattice)
        .groupBy(to_cell_index(x).alias("cell_x"), to_cell_index(y).alias("cell_y"))
        .agg(F.count("*").alias("n_rows"))
    )


def marginal_histogram(
    df: DataFrame, axes: Sequence[Axis], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms for all ``axes`` in a single scan.

    The last bin includes the maximum. Empty bins are included unless there are no rows to plot.
    """
    bin_exprs = (
        F.struct(
            F.lit(axis.column).alias("axis"),
            F.least(F.floor(axis.scaled(bins)), F.lit(bins - 1))
            .cast("int")
            .alias("bin"),
        )
        for axis in axes
    )
    binned = _filter_plottable_rows(df, [axis.column for axis in axes]).select(
        F.inline(F.array(*bin_exprs))
    )
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
        "filled"
    )
    histograms = (
        binned.groupBy("axis", "bin").count().groupBy("axis").agg(counts_by_bin)
    )

    def get_bin_edge(bin_idx: Column) -> Column:
        edges = (
            F.when(
                F.col("axis") == axis.column,
                axis.low + bin_idx * (axis.high - axis.low) / bins,
            )
            for axis in axes
        )
        return F.coalesce(*edges)

    return histograms.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "axis",
        "bin",
        get_bin_edge(F.col("bin")).alias("low_edge"),
        get_bin_edge(F.col("bin") + 1).alias("high_edge"),
        F.zeroifnull(F.try_element_at("filled", "bin")).alias("n_rows"),
    )
