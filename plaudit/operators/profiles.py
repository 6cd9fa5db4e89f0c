"""Summaries per business, user, name and rating.

Posts are aggregated to one row per business or user before joining those tables, which avoids join key skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.names import UNKNOWN
from plaudit.functions.ratings import is_valid_rating
from plaudit.operators.joins import join_dimensions
from plaudit.operators.series import with_share

SOURCE_COUNTS = {"review_count": "reviews", "tip_count": "tips"}


def _source_counts() -> list[Column]:
    return [
        F.count_if(F.col("source") == source).alias(name)
        for name, source in SOURCE_COUNTS.items()
    ]


def with_post_counts(df: DataFrame, posts: DataFrame, join_key: str) -> DataFrame:
    """Add `review_count` and `tip_count` to users or businesses, defaulting to 0 for those without posts."""
    return df.join(
        posts.groupBy(join_key).agg(*_source_counts()), join_key, "left"
    ).fillna(0, list(SOURCE_COUNTS))


def unresolved_names(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the users and posts excluded from gender analyses, per name key missing from the dictionary."""
    unresolved_users = (
        users.filter(F.col("gender") == UNKNOWN)
        .select("user_id", "name_key")
        .fillna("", ["name_key"])
    )
    return (
        with_post_counts(unresolved_users, posts, "user_id")
        .groupBy("name_key")
        .agg(
            F.count("*").alias("user_count"),
            *(F.sum(name).alias(name) for name in SOURCE_COUNTS),
        )
    )


def user_summaries(users: DataFrame, posts: DataFrame, places: DataFrame) -> DataFrame:
    """Return each user's post counts by source, first and last post dates, total words and distinct country count."""
    total_cols = [*SOURCE_COUNTS, "total_words"]
    joined = join_dimensions(
        posts.select("source", "user_id", "business_id", "day", "word_count"),
        "left",
        business_id=places,
    )
    activity = joined.groupBy("user_id").agg(
        *_source_counts(),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("word_count").alias("total_words"),
        F.count_distinct("country").cast("int").alias("countries"),
    )
    return (
        users.select("user_id", "gender")
        .join(activity, "user_id", "left")
        .fillna(0, [*total_cols, "countries"])
    )


def rating_profile(
    reviews: DataFrame, users: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute the star rating distribution and mean review length by country and author gender."""
    rated_reviews = reviews.filter(is_valid_rating()).select(
        "user_id", "business_id", "stars", "word_count"
    )
    counts = (
        join_dimensions(
            rated_reviews, business_id=places, user_id=users.select("user_id", "gender")
        )
        .groupBy("country", "gender", "stars")
        .agg(
            F.count("*").alias("review_count"), F.avg("word_count").alias("mean_words")
        )
    )
    shares = with_share(counts, ["country", "gender"], "review_count")
    return shares.select(
        "country", "gender", "stars", "review_count", "share", "mean_words"
    )
