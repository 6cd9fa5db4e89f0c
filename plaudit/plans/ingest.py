"""Jobs that ingest raw deliveries and enrich the tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.dataset import open_dump, open_tables
from plaudit.functions.names import MALE
from plaudit.operators.quality import infer_fields
from plaudit.runtime.scratch import new_scratch_path
from plaudit.runtime.sizing import repartition_if_small
from plaudit.sources.dump import Dialect, import_dump, read_dump, with_json_fields
from plaudit.sources.names import read_name_files
from plaudit.sources.tables import lines_path


def load_dump(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Load a dump's JSON lines into typed tables, quarantine invalid lines, and return a reconciliation report."""
    path = lines_path(spark, data_dir, "dump_lines")
    return import_dump(
        spark, path, output or new_scratch_path(spark, "dump"), dialect
    ).ledger()


def infer_dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each record kind from all of its lines."""
    return infer_fields(
        with_json_fields(
            repartition_if_small(
                read_dump(spark, lines_path(spark, data_dir, "dump_lines"))
            )
        )
    )


def open_dataset(
    spark: SparkSession, data_dir: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Register five enriched views from a raw dump and name files, and return summary statistics for each."""
    open_dump(
        spark,
        lines_path(spark, data_dir, "dump_lines"),
        lines_path(spark, data_dir, "name_lines"),
        dialect,
    )

    def month_range_aggs(month_col: str) -> list[Column]:
        return [
            F.min(month_col).alias("first_month"),
            F.max(month_col).alias("last_month"),
        ]

    post_aggs = [
        *month_range_aggs("month_end"),
        F.zeroifnull(F.sum("word_count")).alias("total_words"),
    ]
    user_aggs = [
        *month_range_aggs("member_month"),
        F.count_if(F.col("gender") == MALE).alias("male_count"),
    ]
    aggs_by_view = {
        "reviews": post_aggs,
        "tips": post_aggs,
        "users": user_aggs,
        "known_gender_users": user_aggs,
        "business": [],
    }
    summaries = (
        spark.table(view).agg(
            F.lit(view).alias("view_name"), F.count("*").alias("row_count"), *aggs
        )
        for view, aggs in aggs_by_view.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def merge_name_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid records from all text and CSV files in the names directory."""
    names_dir = lines_path(spark, data_dir, "name_lines")
    return read_name_files(spark, names_dir, "txt").unionByName(
        read_name_files(spark, names_dir, ".csv")
    )


def name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each given name to the gender with more births."""
    return open_tables(spark, data_dir).name_dictionary


def enrich_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's gender from the display name, add the signup month, and register both user views."""
    dataset = open_tables(spark, data_dir)
    dataset.publish("users", "known_gender_users")
    return dataset.users.drop("name", "member_since")


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day, month end and word count to every review, and register a view that includes the review text."""
    dataset = open_tables(spark, data_dir).for_text_work()
    dataset.publish("reviews")
    return dataset.reviews.drop("date", "text")


def enrich_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day, month end and word count to every tip, and register the result as a view."""
    dataset = open_tables(spark, data_dir)
    dataset.publish("tips")
    return dataset.tips.drop("date")
