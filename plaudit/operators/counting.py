"""Word counts.

Regex matching costs several times more than splitting on spaces, and most tokens are repeats. Raw texts
are therefore split and counted first, and only the distinct tokens are normalised.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import normalise, tokens


def count_raw_tokens(
    df: DataFrame, text: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count space-delimited tokens, returning (group_cols..., piece, occurrences)."""
    raw_tokens = df.select(
        *group_cols, F.explode(F.split(text, " ")).alias("piece")
    ).filter(F.col("piece") != "")
    return raw_tokens.groupBy(*group_cols, "piece").agg(
        F.count("*").alias("occurrences")
    )


def count_words(documents: DataFrame, text: str = "review") -> DataFrame:
    """Return (word, occurrences) for normalised texts."""
    return count_raw_tokens(documents, text).withColumnRenamed("piece", "word")


def count_raw_words(posts: DataFrame, text: str = "text") -> DataFrame:
    """Count words in raw texts. Equivalent to normalising them and calling `count_words`."""
    partial_counts = count_raw_tokens(posts, text).select(
        F.explode(tokens(normalise("piece"))).alias("word"), "occurrences"
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
