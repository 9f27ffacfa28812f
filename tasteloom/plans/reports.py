"""Jobs that convert grid search result matrices into tables for charts and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import grids
from tasteloom.sources.sinks import output_folder, stage_parquet
from tasteloom.sources.tables import Data, read_table
from tasteloom.sources.versioned import UpsertTable

_POINTS = """runs AS (SELECT DISTINCT * FROM grid_runs), points AS (
    SELECT run_id, model_name, dataset, finished_at, model_name || '_' || dataset AS label,
           ((i - 1) * len(regs) + j)::INT AS grid_pos, ranks[i] AS factor_rank, regs[j] AS reg,
           map_grid[i][j] AS map_at_100, precision_grid[i][j] AS precision_at_100,
           ndcg_grid[i][j] AS ndcg_at_100, seconds_grid[i][j] AS fit_seconds,
           (map_at_100 + precision_at_100 + ndcg_at_100) / 3 AS composite
    FROM (SELECT *, generate_subscripts(regs, 1) AS j
          FROM (SELECT *, generate_subscripts(ranks, 1) AS i FROM runs))
), metric_values AS (
    SELECT * FROM (
        SELECT *, unnest(['map', 'precision', 'ndcg', 'seconds']) AS metric,
               unnest([map_at_100, precision_at_100, ndcg_at_100, fit_seconds]) AS metric_value
        FROM points)
    WHERE metric_value IS NOT NULL
)"""


def _read_grid_points(spark: SparkSession, data: Data) -> DataFrame:
    return grids.results_long(grids.distinct_runs(read_table(spark, data, "grid_runs")))


def grid_report(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Write one labelled row per run and grid point to ``grid_report``, and return the table."""
    column_mapping = {
        "map": "map_at_100",
        "precision": "precision_at_100",
        "ndcg": "ndcg_at_100",
        "seconds": "fit_seconds",
    }
    points_df = _read_grid_points(spark, data).select(
        "run_id",
        "grid_pos",
        "label",
        "factor_rank",
        "reg",
        *column_mapping,
        "composite",
    )
    folder = output_folder(spark, output_dir, "grid_report")
    return stage_parquet(
        points_df.withColumnsRenamed(column_mapping), folder, "grid_report"
    )


GRID_POINTS_SQL = f"""
WITH {_POINTS}
SELECT run_id, grid_pos, label, factor_rank, reg,
       map_at_100, precision_at_100, ndcg_at_100, fit_seconds, composite
FROM points
"""


def select_best_settings(spark: SparkSession, data: Data) -> DataFrame:
    """Select each grid search's best rank and regularization by its model's selection metric."""
    best_df = grids.best_settings(read_table(spark, data, "grid_runs"))
    return best_df.select(
        "run_id", *grids.SERIES, "criterion", "factor_rank", "reg", "best_score"
    )


BEST_SETTINGS_SQL = f"""
WITH {_POINTS}
SELECT run_id, model_name, dataset, if(model_name = 'als', 'composite', 'precision') AS criterion,
       factor_rank, reg, if(model_name = 'als', composite, precision_at_100) AS best_score
FROM points WHERE best_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY best_score DESC, grid_pos) = 1
"""


def compare_models(
    spark: SparkSession, data: Data, *, rank: int | None = None
) -> DataFrame:
    """Return fit time and precision in long format for the latest run per model and dataset."""
    metrics_df = grids.compare_models(read_table(spark, data, "grid_runs"), rank=rank)
    return metrics_df.select(
        "run_id", "factor_rank", "reg", "metric", "label", "metric_value"
    )


LATEST_RUN_VALUES_SQL = f"""
WITH {_POINTS}, latest AS (
    SELECT run_id FROM runs WHERE finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, dataset
                               ORDER BY finished_at DESC, run_id DESC) = 1
)
SELECT run_id, factor_rank, reg, metric, label, metric_value
FROM metric_values SEMI JOIN latest USING (run_id) WHERE metric IN ('precision', 'seconds')
"""


def results_matrix(
    spark: SparkSession, data: Data, *, ranks: Sequence[int] = grids.RANKS
) -> DataFrame:
    """Pivot each metric of each grid search into a regularization-by-rank table."""
    return grids.results_matrix(read_table(spark, data, "grid_runs"), ranks)


RESULTS_MATRIX_SQL = """
WITH matrices AS (
    SELECT run_id, ranks, regs, unnest(['map', 'precision', 'ndcg', 'seconds']) AS metric,
           unnest([map_grid, precision_grid, ndcg_grid, seconds_grid]) AS m
    FROM (SELECT DISTINCT * FROM grid_runs)
)
SELECT run_id, metric, regs[j] AS reg,
       m[list_position(ranks, 5)][j] AS rank_5, m[list_position(ranks, 10)][j] AS rank_10,
       m[list_position(ranks, 20)][j] AS rank_20, m[list_position(ranks, 50)][j] AS rank_50
FROM (SELECT *, generate_subscripts(regs, 1) AS j FROM matrices WHERE m IS NOT NULL)
"""


def current_results_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the target table of :func:`results_upsert` in ``folder``."""
    schema = (
        "model_name string, dataset string, factor_rank int, reg double, metric string, "
        "metric_value double, run_id bigint, finished_at timestamp_ntz"
    )
    path = f"{folder}/current_results"
    return UpsertTable(spark, path, schema, grids.RESULT_KEY, grids.newest_values)


def results_upsert(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Upsert runs into a table of the latest value per model, dataset, grid point and metric.

    Nulls never overwrite existing values, and the upsert is idempotent.
    """
    table = current_results_table(
        spark, output_folder(spark, output_dir, "results_upsert")
    )
    table.upsert(
        grids.metric_values(grids.results_long(read_table(spark, data, "grid_runs")))
    )
    return table.read().drop("finished_at")


NEWEST_RESULTS_SQL = f"""
WITH {_POINTS}
SELECT model_name, dataset, factor_rank, reg, metric, metric_value, run_id FROM metric_values
QUALIFY row_number() OVER (PARTITION BY model_name, dataset, factor_rank, reg, metric
                           ORDER BY finished_at DESC NULLS LAST, run_id DESC) = 1
"""


def fit_time_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize fit time by rank for each model and dataset."""
    return grids.summarize_fit_times(_read_grid_points(spark, data))


FIT_TIMES_SQL = f"""
WITH {_POINTS}
SELECT model_name, dataset, factor_rank, count(*) AS n_fits, min(fit_seconds) AS min_seconds,
       median(fit_seconds) AS median_seconds, max(fit_seconds) AS max_seconds,
       sum(fit_seconds) AS total_seconds
FROM points WHERE fit_seconds IS NOT NULL GROUP BY ALL
"""
