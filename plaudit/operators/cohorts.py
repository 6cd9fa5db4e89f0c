"""Country cohorts.

Country is an attribute of a business, not of a user. For each source, a country's cohort is every user
with a post in that country, dated or not. Cohort activity covers its members' posts in all countries.

`business_countries` holds (business_id, country) for businesses with a known country. Posts are aggregated
per user first, which limits skew: even the most active user has at most months x countries rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.operators.joins import join_dimensions
from plaudit.operators.series import with_share

NO_COUNTRY = "none"


def count_user_posts(
    posts: DataFrame, business_countries: DataFrame, *group_cols: str
) -> DataFrame:
    """Count `posts` per source, user, `group_cols` and `post_country`, which may be null."""
    user_posts = posts.filter(F.isnotnull("user_id")).select(
        "source", "user_id", "business_id", *group_cols
    )
    return (
        join_dimensions(user_posts, "left", business_id=business_countries)
        .groupBy(
            "source", "user_id", *group_cols, F.col("country").alias("post_country")
        )
        .agg(F.count("*").alias("posts"))
    )


def _over_user_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("user_id", "source"))


def _attribute_to_countries(user_months: DataFrame, countries: Column) -> DataFrame:
    """Explode each dated row into one row per `country` it is attributed to."""
    attributed = user_months.withColumn("country", countries).filter(
        F.isnotnull("month_end")
    )
    return attributed.withColumn("country", F.explode("country"))


def cohort_activity(
    posts: DataFrame, business_countries: DataFrame, authors: DataFrame | None = None
) -> DataFrame:
    """Return each cohort's monthly `posts` and their `share` of the cohort's total.

    If `authors` is given, include only those users and return a separate series per gender.
    """
    group_cols = ["source", "country"]
    user_months = count_user_posts(posts, business_countries, "month_end")
    if authors is not None:
        group_cols.append("gender")
        user_months = user_months.join(authors, "user_id")
    attributed = _attribute_to_countries(
        user_months, _over_user_window(F.collect_set("post_country"))
    )
    return with_share(
        attributed.groupBy(*group_cols, "month_end").agg(F.sum("posts").alias("posts")),
        group_cols,
    )


def cohort_members(posts: DataFrame, business_countries: DataFrame) -> DataFrame:
    """Return one row per (source, country, user_id) with the user's `local_posts` and `all_posts`."""
    members = count_user_posts(posts, business_countries).select(
        "source",
        F.col("post_country").alias("country"),
        "user_id",
        F.col("posts").alias("local_posts"),
        _over_user_window(F.sum("posts")).alias("all_posts"),
    )
    return members.filter(F.isnotnull("country"))


def activity_abroad(posts: DataFrame, business_countries: DataFrame) -> DataFrame:
    """Count each cohort's dated posts and distinct authors by the country of the post."""
    attributed = _attribute_to_countries(
        count_user_posts(posts, business_countries, "month_end"),
        _over_user_window(F.collect_set("post_country")),
    )
    counts = attributed.groupBy(
        "source",
        F.col("country").alias("cohort_country"),
        F.coalesce("post_country", F.lit(NO_COUNTRY)).alias("post_country"),
    ).agg(F.sum("posts").alias("posts"), F.count_distinct("user_id").alias("authors"))
    return with_share(counts, ["source", "cohort_country"])


def cohort_overlap(posts: DataFrame, business_countries: DataFrame) -> DataFrame:
    """Return the sizes, shared user count and Jaccard index of each pair of cohorts within a source.

    Users are first aggregated by their set of countries, so the size of every later step depends
    only on the number of countries.
    """
    posts_with_country = join_dimensions(
        posts.filter(F.isnotnull("user_id")).select("source", "user_id", "business_id"),
        business_id=business_countries,
    )
    country_sets = (
        posts_with_country.groupBy("source", "user_id")
        .agg(F.sort_array(F.collect_set("country")).alias("countries"))
        .groupBy("source", "countries")
        .count()
    )
    shared_by_country = (
        country_sets.withColumn("country_a", F.explode("countries"))
        .withColumn("other", F.explode("countries"))
        .groupBy("source", "country_a", "other")
        .agg(F.sum("count").alias("users"))
        .groupBy("source", "country_a")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("other", "users"))).alias(
                "shared"
            )
        )
        .withColumn("users_a", F.try_element_at("shared", "country_a"))
    )
    cohort = F.struct(
        F.col("country_a").alias("country_b"), F.col("users_a").alias("users_b")
    )
    shared_users = F.zeroifnull(F.try_element_at("shared", "country_b"))
    return (
        shared_by_country.withColumn(
            "cohorts", F.collect_list(cohort).over(Window.partitionBy("source"))
        )
        .select("*", F.inline("cohorts"))
        .filter(F.col("country_a") < F.col("country_b"))
        .select(
            "source",
            "country_a",
            "country_b",
            "users_a",
            "users_b",
            shared_users.alias("shared_users"),
            (shared_users / (F.col("users_a") + F.col("users_b") - shared_users)).alias(
                "jaccard"
            ),
        )
    )
