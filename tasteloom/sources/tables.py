"""Schemas, path resolution and readers for the named tables that jobs consume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tasteloom.session import apply_job_defaults
from tasteloom.sources import files

# Either a directory containing each table as ``<name>.parquet``, or a mapping of table name to path.
Data = str | Mapping[str, str]

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating float, ts bigint"
SPLIT_TABLES = ("train_ratings", "heldout_ratings")

# Per-split directories that can be passed by path instead of the labelled heldout_ratings table.
HELDOUT_FOLDERS = {"validation": "validation_ratings", "test": "test_ratings"}

# Alternative name accepted for each rating column.
COLUMN_ALIASES = {
    "user_id": "userId",
    "item_id": "movieId",
    "rating": "rating",
    "ts": "timestamp",
}

# By default, the file stream source silently skips late files over a week older than the newest file.
MAX_FILE_AGE = "36500d"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "train_ratings": RATINGS_SCHEMA,
    "validation_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "heldout_ratings": f"{RATINGS_SCHEMA}, split string",
    "rating_feed": f"event_id bigint, {RATINGS_SCHEMA}, logged_at timestamp_ntz",
    "rating_lines": "file_name string, line_no bigint, line_text string",
    "user_factors": "user_id bigint, features array<float>, bias float",
    "item_factors": "item_id bigint, features array<float>, bias float",
    "served_lists": "user_id bigint, pos int, item_id bigint, score float",
    "movies": "item_id bigint, title string, genres string",
    "movie_tags": "user_id bigint, item_id bigint, tag string, ts bigint",
    "grid_runs": (
        "run_id bigint, model_name string, dataset string, finished_at timestamp_ntz, "
        "ranks array<int>, regs array<double>, "
        "map_grid array<array<double>>, precision_grid array<array<double>>, "
        "ndcg_grid array<array<double>>, seconds_grid array<array<double>>"
    ),
}


def table_path(data: Data, name: str) -> str:
    """Return the path of table ``name``. Outputs use the same layout, so jobs can be chained."""
    if not isinstance(data, Mapping):
        return f"{str(data).rstrip('/')}/{name}.parquet"
    if name not in data:
        raise ValueError(f"No path was given for the table {name}")
    return str(data[name])


def _scan_parquet(spark: SparkSession, reader: DataFrameReader, path: str) -> DataFrame:
    """Read Parquet, preserving the ``split`` column when the path selects specific partitions."""
    base_path, partition_marker, _ = path.partition("/split=")
    if not partition_marker:
        return reader.parquet(path)
    return reader.option("basePath", base_path).parquet(
        *files.glob_paths(spark, path) or [path]
    )


def split_folders(train: str, validation: str, test: str) -> Data:
    """Build the input mapping for training and evaluation jobs from three ratings directories."""
    return {
        "train_ratings": train,
        "validation_ratings": validation,
        "test_ratings": test,
    }


def _has_heldout_folders(data: Data) -> bool:
    return isinstance(data, Mapping) and not data.keys().isdisjoint(
        HELDOUT_FOLDERS.values()
    )


def split_table_names(data: Data) -> tuple[str, ...]:
    """Return the names of the tables that :func:`read_split_tables` reads."""
    if _has_heldout_folders(data):
        return ("train_ratings", *HELDOUT_FOLDERS.values())
    return SPLIT_TABLES


def _read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    try:
        return _scan_parquet(spark, apply_job_defaults(spark).read, path)
    except AnalysisException as exc:
        raise ValueError(
            f"{path} is not a Parquet table: {exc.getCondition()}"
        ) from exc


def read_table(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns raise instead of being null-filled."""
    if name == "heldout_ratings" and _has_heldout_folders(data):
        validation_df, test_df = (
            read_table(spark, data, table_name).withColumn("split", F.lit(split))
            for split, table_name in HELDOUT_FOLDERS.items()
        )
        return validation_df.union(test_df)
    path = table_path(data, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    if SCHEMAS[name] == RATINGS_SCHEMA:
        return read_ratings(spark, path)
    if missing := sorted(
        set(schema.names) - set(_read_with_inferred_schema(spark, path).columns)
    ):
        raise ValueError(f"{path} is not a {name} table: it lacks {', '.join(missing)}")
    return _scan_parquet(spark, spark.read.schema(schema), path)


def read_split_tables(spark: SparkSession, data: Data) -> tuple[DataFrame, DataFrame]:
    """Read the training and held-out ratings."""
    train_df, heldout_df = (read_table(spark, data, name) for name in SPLIT_TABLES)
    return train_df, heldout_df


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet ratings, resolving column aliases and casting to the ratings schema.

    Extra columns are ignored, and ``ts`` is null if there is no timestamp column. Raises
    ``ValueError`` if any other rating column is missing, or if any rating column is not numeric.
    """
    source_df = _read_with_inferred_schema(spark, path)

    def resolve_column(name: str) -> Column:
        source_name = next(
            (
                alias
                for alias in (name, COLUMN_ALIASES[name])
                if alias in source_df.columns
            ),
            None,
        )
        if source_name is None and name == "ts":
            return F.lit(None)
        if source_name is None:
            raise ValueError(f"{path} has no column {name}")
        if not isinstance(source_df.schema[source_name].dataType, NumericType):
            raise ValueError(f"The column {source_name} of {path} is not numeric")
        return F.col(source_name)

    schema = StructType.fromDDL(RATINGS_SCHEMA)
    return source_df.select(
        [
            resolve_column(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def stream_table(
    spark: SparkSession, data: Data, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a named table as a file stream with its declared schema."""
    reader = (
        apply_job_defaults(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, so use a glob to support single files too.
    parent, separator, basename = table_path(data, name).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def check_schema(spark: SparkSession, data: Data, name: str) -> None:
    """Raise unless the stored table has every declared column with its declared type."""
    path = table_path(data, name)
    actual_types = dict(_read_with_inferred_schema(spark, path).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{path} is not a {name} table: {'; '.join(mismatches)}")


def register_views(**tables: DataFrame) -> None:
    """Register DataFrames as temporary views for SQL queries in the same session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
