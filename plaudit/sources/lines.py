"""Read raw text files into DataFrames with one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators.ranking import number_sorted_runs


def read_lines(
    spark: SparkSession, paths: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Return a (file_path, file_name, line) row for every line in the files.

    `numbered` adds a `line_id` ordered by file path, then by position within the file.
    This requires a copy of the lines in scratch storage, but no shuffle.
    """
    lines_df = spark.read.text(list(paths)).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        F.col("value").alias("line"),
    )
    if numbered:
        lines_df = number_sorted_runs(
            lines_df, ["file_path", "file_block_start"], "line_id"
        )
    return lines_df.drop("file_block_start")
