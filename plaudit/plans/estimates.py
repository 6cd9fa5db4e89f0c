"""Approximate aggregation jobs that trade a small, bounded error for much less shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import open_tables
from plaudit.operators import sketches
from plaudit.operators.joins import join_dimensions


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users active in each country per month, per year and overall."""
    dataset = open_tables(spark, data_dir)
    return sketches.active_users(dataset.posts(), dataset.places())


def approx_word_count_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of review and tip length by author gender."""
    dataset = open_tables(spark, data_dir).for_text_work()
    lengths = dataset.posts().select("source", "user_id", "word_count")
    lengths_with_gender = join_dimensions(
        lengths, user_id=dataset.users.select("user_id", "gender")
    )
    estimates = sketches.percentiles(
        lengths_with_gender, ["source", "gender"], "word_count", percentiles
    )
    return estimates.withColumnRenamed("count", "posts")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a frequency of at least 0.1% in reviews or tips, without counting every distinct word."""
    return sketches.frequent_words(
        open_tables(spark, data_dir).for_text_work().posts(), ["source"]
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct words and bigrams in each country's corpus, to size tables before building them."""
    return sketches.vocabulary_size(
        open_tables(spark, data_dir).labelled_corpus(country=None), ["country"]
    )
