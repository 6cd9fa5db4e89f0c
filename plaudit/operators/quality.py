"""Data quality checks and schema inference for raw input."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.dates import parse_day
from plaudit.functions.json_values import json_type
from plaudit.functions.ratings import is_valid_rating
from plaudit.functions.text import digest


def quality_report(
    reviews: DataFrame, tips: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Run the data quality checks and return (table_name, check_name, failing_rows, total_rows).

    Expects raw reviews, tips and users, and businesses with a `country` column.
    """
    user_checks = {
        "bad_date": _count_when(parse_day("member_since").isNull()),
        "null_name": _count_when(F.isnull("name")),
    }
    check_results = [
        *_run_post_checks(
            "reviews",
            reviews,
            users,
            businesses,
            bad_stars=_count_when(F.isnull("stars") | ~is_valid_rating()),
        ),
        *_run_post_checks("tips", tips, users, businesses),
        _aggregate_checks("users", users.withColumn("count", F.lit(1)), **user_checks),
        _aggregate_checks(
            "businesses",
            businesses.withColumn("count", F.lit(1)),
            no_country=_count_when(F.isnull("country")),
        ),
    ]
    return reduce(DataFrame.unionByName, check_results)


def _run_post_checks(
    table: str,
    posts: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    **extra_checks: Column
) -> list[DataFrame]:
    def match_keys(key: str, dimension: DataFrame) -> DataFrame:
        return (
            posts.groupBy(key)
            .count()
            .join(dimension.select(key, F.lit(True).alias("listed")), key, "left")
        )

    distinct_rows = (
        posts.withColumn("text", digest("text")).groupBy(*posts.columns).count()
    )
    row_checks = {
        "repeated_row": F.col("count") - 1,
        "bad_date": _count_when(parse_day("date").isNull()),
        "null_text": _count_when(F.isnull("text")),
    }
    return [
        _aggregate_checks(table, distinct_rows, **row_checks, **extra_checks),
        _aggregate_checks(
            table,
            match_keys("user_id", users),
            unknown_user=_count_when(F.isnull("listed")),
        ),
        _aggregate_checks(
            table,
            match_keys("business_id", businesses),
            unknown_business=_count_when(F.isnull("listed")),
        ),
    ]


def _count_when(condition: Column) -> Column:
    return F.when(condition, F.col("count"))


def _aggregate_checks(table: str, groups: DataFrame, **checks: Column) -> DataFrame:
    """Return one row per check with its failing and total row counts.

    `groups` holds each group's size in `count`. Each check evaluates to the number of failing rows in a group.
    """
    failure_counts = F.array(*(F.zeroifnull(F.sum(check)) for check in checks.values()))
    totals = groups.agg(
        F.map_from_arrays(F.lit(list(checks)), failure_counts).alias("failures"),
        F.zeroifnull(F.sum("count")).alias("total_rows"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.explode("failures").alias("check_name", "failing_rows"),
        "total_rows",
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the type and count the occurrences of each top-level field in (kind, json_fields) rows.

    Mixed integer and floating-point values widen to `double`. Other mixed types and all-null fields become `string`.
    """
    fields = lines.select("kind", F.explode("json_fields").alias("field_name", "value"))
    type_counts = fields.groupBy(
        "kind", "field_name", json_type(F.col("value")).alias("type")
    ).count()
    types = F.sort_array(F.collect_list("type"))
    field_type = F.when(F.size(types) == 1, F.get(types, 0)).when(
        types == F.lit(["double", "long"]), "double"
    )
    return type_counts.groupBy("kind", "field_name").agg(
        field_type.otherwise("string").alias("field_type"),
        F.sum("count").alias("present_count"),
        F.sum(F.when(F.isnotnull("type"), F.col("count")).otherwise(0)).alias(
            "non_null_count"
        ),
    )
