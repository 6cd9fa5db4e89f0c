"""Read and write word vectors as text, where each line is a word followed by its vector components."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.functions.text import words
from plaudit.runtime import files
from plaudit.runtime.sizing import repartition_if_small
from plaudit.sources.lines import read_lines
from plaudit.sources.tables import SCHEMAS, is_table

DIMENSIONS = 100
BYTE_ORDER_MARK = "\ufeff"
DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def read_word_vectors(
    spark: SparkSession, path: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Read (word, line_id, vector) rows from a text file, a directory of text files or a Parquet table of lines."""
    file_paths = files.require_paths(spark, path, "word vectors")
    if is_table(path):
        lines_df = spark.read.schema(SCHEMAS["vector_lines"]).parquet(path)
    else:
        lines_df = read_lines(spark, file_paths, numbered=True)
    return parse_vector_lines(repartition_if_small(lines_df), dimensions)


def parse_vector_lines(lines_df: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Parse (line_id, line) rows into vectors and deduplicate by word, keeping the last valid line.

    A valid line has exactly `dimensions` finite numbers after its word, so headers and malformed
    lines are skipped.
    """
    fields_df = lines_df.select(
        "line_id", with_pushdown_barrier(words("line")).alias("fields")
    )
    parsed_df = fields_df.filter(F.size("fields") == dimensions + 1).select(
        "line_id",
        F.get("fields", 0).alias("word"),
        with_pushdown_barrier(
            F.transform(F.slice("fields", 2, dimensions), _as_float)
        ).alias("vector"),
    )
    return (
        parsed_df.filter(F.forall("vector", lambda value: F.abs(value) < float("inf")))
        .groupBy("word")
        .agg(
            F.max("line_id").alias("line_id"),
            F.max_by("vector", "line_id").alias("vector"),
        )
    )


def _as_float(field: Column) -> Column:
    return F.when(field.rlike(DECIMAL), field.try_cast("float"))


def export_word_vectors(vectors_df: DataFrame, export_dir: str) -> None:
    """Write (word, occurrences, vector) rows as text to `vectors` and `vocabulary` under `export_dir`.

    Floats are written with enough precision to round-trip exactly. An existing export is never overwritten.
    """
    _write_lines(
        vectors_df, F.col("vector").cast("array<string>"), f"{export_dir}/vectors"
    )
    _write_lines(
        vectors_df, F.col("occurrences").cast("string"), f"{export_dir}/vocabulary"
    )


def _write_lines(df: DataFrame, values: Column, path: str) -> None:
    """Write each word and its values as a line of text, with one file per partition.

    Readers strip a leading byte-order mark (BOM), so an extra one is prepended if a file's first word starts with one.
    """
    is_first = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    flagged_df = df.withColumn("_is_first", is_first)
    bom = F.when(
        F.col("_is_first") & F.col("word").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    flagged_df.select(F.concat(bom, F.concat_ws(" ", "word", values))).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def read_export(
    spark: SparkSession, export_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Read the (word, occurrences, vector) rows written by `export_word_vectors`."""
    fields = F.split("value", " ")
    vocab_df = spark.read.text(f"{export_dir}/vocabulary").select(
        F.get(fields, 0).alias("word"),
        F.get(fields, 1).cast("bigint").alias("occurrences"),
    )
    return vocab_df.join(
        read_word_vectors(spark, f"{export_dir}/vectors", dimensions).drop("line_id"),
        "word",
    )
