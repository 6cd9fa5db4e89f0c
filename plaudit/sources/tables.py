"""Data directory layout: Parquet tables, and inputs that may also be supplied as raw text files."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.runtime import files

SCHEMAS = {
    "reviews": "review_id bigint, user_id string, business_id string, date string, stars bigint, text string",
    "tips": "user_id string, business_id string, date string, text string",
    "users": "user_id string, name string, member_since string",
    "businesses": "business_id string, state string",
    "country_states": "state string, country string",
    "stop_words": "word string",
    "dump_lines": "line_id bigint, kind string, line string",
    "name_lines": "line_id bigint, file_name string, line string",
    "vector_lines": "line_id bigint, line string",
}
# Raw inputs that a data directory may provide instead of the corresponding lines table.
RAW_FILES = {"dump_lines": "dump", "name_lines": "names", "vector_lines": "vectors.txt"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def lines_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the raw path of a `RAW_FILES` input if it exists, otherwise its Parquet table path."""
    raw_path = f"{data_dir}/{RAW_FILES[name]}"
    return raw_path if files.glob_paths(spark, raw_path) else table_path(data_dir, name)


def is_table(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than raw text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
