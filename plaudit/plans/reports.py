"""Jobs that summarise businesses, users, ratings and data quality."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import open_tables
from plaudit.operators import profiles
from plaudit.operators.quality import quality_report

# Posts are pre-aggregated before each join, so a high-volume author has only one row per state and post type.
# A popular business still has rows for each author; adaptive query execution splits that skewed partition.
STATE_REPORT_SQL = """
WITH posts AS (
    SELECT user_id, business_id, TRUE AS is_review, word_count FROM reviews
    UNION ALL
    SELECT user_id, business_id, FALSE, word_count FROM tips
),
per_business AS (
    SELECT user_id, business_id, is_review, count(*) AS posts, count(word_count) AS texts, sum(word_count) AS words
    FROM posts
    GROUP BY ALL
),
per_state AS (
    SELECT user_id, state, is_review, sum(posts) AS posts, sum(texts) AS texts, sum(words) AS words
    FROM per_business JOIN business USING (business_id)
    WHERE state IS NOT NULL
    GROUP BY ALL
)
SELECT state,
       gender,
       sum(if(is_review, posts, 0)) AS review_count,
       sum(if(is_review, 0, posts)) AS tip_count,
       count(DISTINCT user_id) AS authors,
       try_divide(sum(if(is_review, words, 0)), sum(if(is_review, texts, 0))) AS mean_review_words,
       try_divide(sum(if(is_review, 0, words)), sum(if(is_review, 0, texts))) AS mean_tip_words
FROM per_state JOIN known_gender_users USING (user_id)
GROUP BY state, gender
"""


def sql_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posts, authors and text length by state and gender, using SQL over the registered views."""
    return open_tables(spark, data_dir).for_text_work().sql(STATE_REPORT_SQL)


def country_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business with its country, if known, and its review and tip counts."""
    dataset = open_tables(spark, data_dir)
    return profiles.with_post_counts(dataset.businesses, dataset.posts(), "business_id")


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity: post counts, date range, total words and distinct countries."""
    dataset = open_tables(spark, data_dir).for_text_work()
    return profiles.user_summaries(dataset.users, dataset.posts(), dataset.places())


def unresolved_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name keys missing from the dictionary, with the number of affected users and posts."""
    dataset = open_tables(spark, data_dir)
    return profiles.unresolved_names(dataset.users, dataset.posts())


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare star ratings and review length by country and author gender."""
    dataset = open_tables(spark, data_dir).for_text_work()
    return profiles.rating_profile(dataset.reviews, dataset.users, dataset.places())


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, duplicate and unmatched rows in each table."""
    dataset = open_tables(spark, data_dir)
    return quality_report(
        dataset.raw("reviews"),
        dataset.raw("tips"),
        dataset.raw("users"),
        dataset.businesses,
    )
