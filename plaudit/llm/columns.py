"""Native Spark column expressions for documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def count_matches(pattern: str) -> Column:
    return F.regexp_count(text_or_empty(), F.lit(pattern)).cast("long")


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a `doc_id`."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def group_key(*columns: str) -> Column:
    """Build a null-safe composite join key from the given columns."""
    return F.to_json(F.array(*(F.col(column).cast("string") for column in columns)))
