"""Jobs that compute word cloud terms and weights. Rendering is left to the caller."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import open_tables
from plaudit.functions.ratings import is_valid_rating
from plaudit.operators import terms


def word_cloud_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word cloud of all tips."""
    dataset = open_tables(spark, data_dir).for_text_work()
    return dataset.word_cloud(dataset.tips)


def word_cloud_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a word cloud of reviews for each star rating."""
    dataset = open_tables(spark, data_dir).for_text_work()
    return dataset.word_cloud(dataset.reviews.filter(is_valid_rating()), by=("stars",))


def word_cloud_by_country_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a word cloud of the labelled corpus for each country and author gender."""
    dataset = open_tables(spark, data_dir)
    return dataset.word_cloud(
        dataset.labelled_corpus(country=None), "review", by=("country", "gender")
    )


def word_cloud_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a word cloud for each known business from its combined reviews and tips."""
    dataset = open_tables(spark, data_dir).for_text_work()
    clouds = terms.word_cloud(
        dataset.posts(), "text", dataset.stop_words, ["business_id"], small_groups=True
    )
    # Join after aggregating to avoid shuffling post text and to avoid skew from popular businesses.
    return clouds.join(dataset.raw("businesses"), "business_id", "left_semi")


def word_cloud_with_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a word cloud of all reviews, treating two-word collocations as single terms."""
    dataset = open_tables(spark, data_dir).for_text_work()
    return terms.word_cloud_with_collocations(
        dataset.reviews, "text", dataset.stop_words
    )
