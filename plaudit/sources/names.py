"""Folders of birth-name counts: headerless `name,gender,total` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.runtime import files
from plaudit.sources.lines import read_lines
from plaudit.sources.tables import SCHEMAS, is_table

EXTENSIONS = ("txt", "csv")
RECORD_PATTERN = r"\A[^,]+,[FM],[0-9]{1,9}\z"


def merge_files(spark: SparkSession, path: str, extension: str = "txt") -> DataFrame:
    """Read (extension, file_name, line) rows from all files with the given extension.

    `path` is a directory or a Parquet table of its lines. Leading and trailing dots in `extension` are ignored.
    """
    extension = extension.strip(".")
    if extension not in EXTENSIONS:
        raise ValueError(f"extension must be one of {EXTENSIONS}, not {extension!r}")
    if is_table(path):
        lines_df = spark.read.schema(SCHEMAS["name_lines"]).parquet(path)
    else:
        lines_df = read_lines(
            spark, files.require_paths(spark, f"{path}/*.{extension}", "name files")
        )
    filtered_df = lines_df.filter(F.col("file_name").endswith(f".{extension}"))
    return filtered_df.select(F.lit(extension).alias("extension"), "file_name", "line")


def read_name_files(
    spark: SparkSession, path: str, extension: str = "txt"
) -> DataFrame:
    """Parse the valid records from `merge_files`.

    Quotes and whitespace are preserved, and `Null` is treated as a name rather than a missing value.
    """
    fields = F.split("line", ",")
    valid_df = merge_files(spark, path, extension).filter(
        F.col("line").rlike(RECORD_PATTERN)
    )
    return valid_df.select(
        "extension",
        "file_name",
        F.get(fields, 0).alias("name"),
        F.get(fields, 1).alias("gender"),
        F.get(fields, 2).try_cast("bigint").alias("total"),
    )
