"""Jobs that detect and merge phrases in the labelled corpus."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import open_tables
from plaudit.operators import phrases


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams by co-occurrence and return those that qualify as phrases."""
    return phrases.find_phrases(open_tables(spark, data_dir).labelled_corpus())


def merge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every corpus review with its phrases merged into single tokens."""
    corpus = open_tables(spark, data_dir).stored_corpus()
    return phrases.merge_phrases(corpus, phrases.find_phrases(corpus))


def multi_pass_phrases(
    spark: SparkSession, data_dir: str, passes: int = 3
) -> DataFrame:
    """Find longer phrases by running multiple passes of phrase detection and merging over the corpus."""
    corpus = open_tables(spark, data_dir).labelled_corpus()
    return phrases.count_phrases(phrases.rewrite_with_phrases(corpus, passes))
