"""Jobs that analyse country cohorts. A cohort is the set of users who have ever posted in a country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.dataset import open_tables
from plaudit.functions.names import FEMALE, MALE
from plaudit.operators import cohorts
from plaudit.operators.series import pivot_series, with_growth

COMPARED_COUNTRIES = ("USA", "UK", "CAN", "DEU")


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of each cohort's posts, including posts in other countries."""
    return open_tables(spark, data_dir).cohort_activity()


def cohort_activity_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's monthly post shares separately for female and male members."""
    return open_tables(spark, data_dir).cohort_activity(by_gender=True)


def aligned_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot four countries' cohort shares into one gap-filled monthly series per source."""
    conditions = {
        f"{country.lower()}_share": F.col("country") == country
        for country in COMPARED_COUNTRIES
    }
    dataset = open_tables(spark, data_dir)
    return pivot_series(
        cohorts.cohort_activity(dataset.posts(), dataset.places()),
        ["source"],
        "share",
        conditions,
    )


def aligned_gender_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot female and male review and tip shares into one gap-filled monthly series per country."""
    conditions = {
        f"{gender_label}_{post_type}_share": (F.col("source") == source)
        & (F.col("gender") == gender)
        for post_type, source in (("review", "reviews"), ("tip", "tips"))
        for gender_label, gender in (("female", FEMALE), ("male", MALE))
    }
    dataset = open_tables(spark, data_dir)
    series = cohorts.cohort_activity(dataset.posts(), dataset.places(), dataset.authors)
    return pivot_series(series, ["country"], "share", conditions)


def cohort_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals and month-over-month and year-over-year growth for each cohort."""
    dataset = open_tables(spark, data_dir)
    return with_growth(
        cohorts.cohort_activity(dataset.posts(), dataset.places()),
        ["source", "country"],
    )


def country_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's members with their in-country and total post counts."""
    dataset = open_tables(spark, data_dir)
    return cohorts.cohort_members(dataset.posts(), dataset.places())


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the user overlap between each pair of cohorts."""
    dataset = open_tables(spark, data_dir)
    return cohorts.cohort_overlap(dataset.posts(), dataset.places())


def cohort_activity_abroad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each cohort's activity comes from posts in other countries."""
    dataset = open_tables(spark, data_dir)
    return cohorts.activity_abroad(dataset.posts(), dataset.places())
