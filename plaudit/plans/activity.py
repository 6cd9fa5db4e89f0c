"""Jobs that aggregate activity over time."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import open_tables
from plaudit.operators import activity


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and tips per month to track platform growth."""
    return open_tables(spark, data_dir).monthly_activity()


def gender_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by male and female authors on each day that has both."""
    return open_tables(spark, data_dir).gender_counts(per="day")


def gender_counts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by male and female authors in each month that has both."""
    return open_tables(spark, data_dir).gender_counts(per="month")


def count_signups_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups by male and female users in each month that has both."""
    return open_tables(spark, data_dir).gender_counts("users")


def business_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series for each business, from its first post to its last."""
    dataset = open_tables(spark, data_dir)
    return activity.business_series(dataset.posts(), dataset.raw("businesses"))


def monthly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise post length per month for female and male authors."""
    dataset = open_tables(spark, data_dir).for_text_work()
    return activity.monthly_lengths(dataset.posts(), dataset.authors)


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by signup month and gender: the share of users who post in later months."""
    dataset = open_tables(spark, data_dir)
    return activity.retention(dataset.posts(), dataset.known_gender_users)
