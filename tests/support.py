"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.sources.tables import RATINGS_SCHEMA, SCHEMAS, Data, table_path


def data_folder(name: str) -> str:
    """Return the path of a dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named table of tuples to ``folder`` as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), table_path(str(folder), name)
        )
    return str(folder)


def load(folder: str | Path, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas without using Spark."""
    return pq.read_table(table_path(str(folder), name)).to_pandas()


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return (
        repr(non_floats),
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as tuples, in no particular order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    if isinstance(expected, DataFrame):
        expected = collect_rows(expected)
    actual = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted((tuple(row) for row in expected), key=_sort_key)
    assert len(actual) == len(
        expected_rows
    ), f"{len(actual)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(query: str, data: Data) -> pa.Table:
    """Run a SQL query in DuckDB against a job's input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS if isinstance(data, str) else data:
            path = table_path(data, name)
            if os.path.exists(path):
                path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{path_glob}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame, query: str, data: str) -> int:
    """Assert that the result's schema and rows match the reference query; return the row count."""
    expected = run_sql(query, data)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows(result, collect_rows(expected))
    return expected.num_rows


def get_ids_and_vectors(
    table: pd.DataFrame, id_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a factor table's sorted ids and their feature vectors in double precision."""
    table = table.sort_values(id_col)
    return table[id_col].to_numpy(), np.stack(table["features"].to_list()).astype(
        np.float64
    )


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffles_on_disk(spark: SparkSession) -> set[str]:
    """Return the ids of shuffles that have files in a local session's scratch directories."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    names = (
        name
        for local_dir in disk_manager.localDirsString()
        for *_, filenames in os.walk(local_dir)
        for name in filenames
    )
    return {name.split("_")[1] for name in names if name.startswith("shuffle_")}


@contextmanager
def cleanup_of_writes(spark: SparkSession) -> Iterator[list[bool]]:
    """Record whether shuffle file cleanup is enabled for each Parquet write.

    Checks the setting rather than the files, which garbage collection may also remove.
    """
    cleanup_flags = []
    original_write = DataFrameWriter.parquet

    def record_and_write(*args, **kwargs):
        setting = spark.conf.get(
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        )
        cleanup_flags.append(setting == "true")
        original_write(*args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield cleanup_flags
