"""Activity metrics over time.

`posts` holds enriched reviews and tips with a `source` column; `authors` holds (user_id, gender) for users whose
gender is known. Rows are not deduplicated, and posts without a valid date are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.dates import calendar_months_between
from plaudit.functions.names import FEMALE, MALE
from plaudit.operators.joins import join_dimensions
from plaudit.operators.series import fill_gaps, with_share


def monthly_counts(
    posts: DataFrame, group_cols: Sequence[str] = ("source",)
) -> DataFrame:
    """Count `posts` per group and month. Months with no posts are omitted."""
    return (
        posts.groupBy(*group_cols, "month_end")
        .agg(F.count("month_end").alias("posts"))
        .filter(F.col("posts") > 0)
    )


def count_genders(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `male_count` and `female_count` per group in a single aggregation."""
    gender = F.col("gender")
    return df.groupBy(*group_cols).agg(
        F.count_if(gender == MALE).alias("male_count"),
        F.count_if(gender == FEMALE).alias("female_count"),
    )


def count_posts_by_gender(
    posts: DataFrame, authors: DataFrame, period_col: str
) -> DataFrame:
    """Count posts by male and female authors per source and `period_col` (`day` or `month_end`)."""
    dated_posts = posts.select("source", "user_id", period_col).filter(
        F.isnotnull(period_col)
    )
    return count_genders(
        join_dimensions(dated_posts, user_id=authors), ["source", period_col]
    )


def count_signups_by_gender(users: DataFrame) -> DataFrame:
    """Count male and female users per signup month."""
    signups = users.select("gender", F.col("member_month").alias("month_end")).filter(
        F.isnotnull("month_end")
    )
    return count_genders(signups, ["month_end"])


def filter_periods_with_both_genders(counts: DataFrame) -> DataFrame:
    """Keep only periods with non-zero counts for both genders, so the two can be compared."""
    return counts.filter((F.col("male_count") > 0) & (F.col("female_count") > 0))


def business_series(posts: DataFrame, businesses: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series of `posts` and `share` per source for each business in `businesses`."""
    group_cols = ["source", "business_id"]
    counts = monthly_counts(posts, group_cols).join(
        businesses.select("business_id"), "business_id", "left_semi"
    )
    return fill_gaps(with_share(counts, group_cols), group_cols)


def monthly_lengths(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute the total, mean, median and maximum word count per source, gender and month.

    The exact median is computed from a histogram of word counts, so high-volume months do not cause skew.
    """
    group_cols = ["source", "gender", "month_end"]
    lengths = posts.dropna(subset=["text", "month_end"]).select(
        "source", "user_id", "month_end", "word_count"
    )
    histogram = (
        join_dimensions(lengths, user_id=authors)
        .groupBy(*group_cols, "word_count")
        .count()
    )
    total_words = F.sum(F.col("word_count") * F.col("count"))
    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("posts"),
        total_words.alias("total_words"),
        (total_words / F.sum("count")).alias("mean_words"),
        F.percentile("word_count", 0.5, F.col("count")).alias("median_words"),
        F.max("word_count").alias("max_words"),
    )


def retention(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of users in each (signup month, gender) cohort who post 0, 1, 2... months after signup."""
    cohort_cols = ["member_month", "gender"]
    members = users.select("user_id", *cohort_cols).filter(F.isnotnull("member_month"))
    activity = (
        monthly_counts(posts, ["user_id"])
        .join(members, "user_id")
        .withColumn(
            "months_since", calendar_months_between("member_month", "month_end")
        )
        .filter(F.col("months_since") >= 0)
        .groupBy(*cohort_cols, "months_since")
        .agg(F.count("*").alias("active_users"), F.sum("posts").alias("posts"))
    )
    return activity.join(
        members.groupBy(*cohort_cols).agg(F.count("*").alias("group_size")), cohort_cols
    ).select(
        *cohort_cols,
        "months_since",
        "group_size",
        "active_users",
        "posts",
        (F.col("active_users") / F.col("group_size")).alias("active_share"),
    )
