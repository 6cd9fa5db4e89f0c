"""Derived columns shared by all analyses: gender, country, day, month and word count."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.functions.dates import month_end, parse_day
from plaudit.functions.names import FEMALE, MALE, UNKNOWN, name_key
from plaudit.functions.text import word_count
from plaudit.operators.joins import join_dimensions


def name_dictionary(births: DataFrame) -> DataFrame:
    """(name, f_count, m_count, gender) per lower-cased name of (name, gender, total). A tie is female."""

    def sum_births(gender_code: str):
        return F.sum(
            F.when(F.col("gender") == gender_code, F.col("total")).otherwise(0)
        )

    return (
        births.withColumn("name", F.lower("name"))
        .groupBy("name")
        .agg(sum_births("F").alias("f_count"), sum_births("M").alias("m_count"))
        .withColumn(
            "gender",
            F.when(F.col("m_count") > F.col("f_count"), MALE).otherwise(FEMALE),
        )
    )


def enrich_users(users: DataFrame, gender_lookup: DataFrame) -> DataFrame:
    """Add `name_key`, `gender` and `member_month`. Gender is inferred from the name, so use it only in aggregates."""
    keyed = users.withColumn("name_key", with_pushdown_barrier(name_key("name")))
    genders = gender_lookup.select(F.col("name").alias("name_key"), "gender")
    return join_dimensions(keyed, "left", name_key=genders).select(
        *keyed.columns,
        F.coalesce("gender", F.lit(UNKNOWN)).alias("gender"),
        month_end("member_since").alias("member_month"),
    )


def filter_known_gender(users: DataFrame) -> DataFrame:
    return users.filter(F.col("gender") != UNKNOWN)


def enrich_posts(posts: DataFrame) -> DataFrame:
    """Add `day`, `month_end` and `word_count` to reviews or tips."""
    with_day = posts.withColumn("day", parse_day("date"))
    return with_day.withColumns(
        {"month_end": F.last_day("day"), "word_count": word_count("text")}
    )


def union_posts(**posts_by_source: DataFrame) -> DataFrame:
    """Union reviews and tips on their common columns, adding a `source` column."""
    first, *others = posts_by_source.values()
    common_cols = [
        column
        for column in first.columns
        if all(column in other.columns for other in others)
    ]
    source_dfs = (
        posts.select(F.lit(source).alias("source"), *common_cols)
        for source, posts in posts_by_source.items()
    )
    return reduce(DataFrame.unionByName, source_dfs)


def enrich_businesses(businesses: DataFrame, country_states: DataFrame) -> DataFrame:
    """Add `country` by exact match on each business's state code, or null if unmatched."""
    return join_dimensions(businesses, "left", state=country_states).select(
        *businesses.columns, "country"
    )
