"""Operators for monthly time series with the schema (series keys..., month_end, values...).

A series has at most one row per calendar month, so its window partition stays small at any data size.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.dates import calendar_months_between

MONTH = "month_end"


def with_share(
    counts: DataFrame, by: Sequence[str], value_col: str = "posts"
) -> DataFrame:
    """Add each aggregated row's `share` of its group's total."""
    return counts.withColumn(
        "share", F.try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*by)))
    )


def fill_gaps(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Insert zero-filled rows for missing months between the first and last month of each series.

    Each row is exploded to cover the gap after it, which avoids building and joining a calendar table.
    """
    value_cols = [column for column in series.columns if column not in (*by, MONTH)]
    next_month = F.lead(MONTH).over(Window.partitionBy(*by).orderBy(MONTH))
    gap_months = F.coalesce(calendar_months_between(MONTH, "_following") - 1, F.lit(0))
    exploded = series.withColumn("_following", next_month).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), gap_months))
    )
    return exploded.select(
        *by,
        F.last_day(F.add_months(MONTH, F.col("_step"))).alias(MONTH),
        *(
            F.when(F.col("_step") == 0, F.col(column)).otherwise(0).alias(column)
            for column in value_cols
        ),
    )


def align_series(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Align the value columns of several DataFrames on a continuous range of months, filling missing values with 0."""
    value_cols = [
        column for df in dfs for column in df.columns if column not in (*by, MONTH)
    ]
    if len(set(value_cols)) < len(value_cols):
        raise ValueError(f"value columns must have different names, not {value_cols}")
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    by_month = unioned.filter(F.isnotnull(MONTH)).groupBy(
        *by, F.last_day(MONTH).alias(MONTH)
    )
    return fill_gaps(
        by_month.agg(
            *(F.zeroifnull(F.sum(column)).alias(column) for column in value_cols)
        ),
        by,
    )


def pivot_series(
    series: DataFrame,
    by: Sequence[str],
    value_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Pivot `value_col` into one column per named condition, then align the columns with `align_series`."""
    wide_df = series.select(
        *by,
        MONTH,
        *(
            F.when(cond, F.col(value_col)).alias(name)
            for name, cond in conditions.items()
        ),
    )
    return align_series([wide_df.dropna(how="all", subset=list(conditions))], by)


def with_growth(
    series: DataFrame, by: Sequence[str], value_col: str = "posts"
) -> DataFrame:
    """Fill gaps, then add a running total and month-over-month and year-over-year growth.

    Growth is null when the previous value is 0 or missing.
    """
    window = Window.partitionBy(*by).orderBy(MONTH)

    def growth_rate(months: int) -> Column:
        previous = F.lag(value_col, months).over(window)
        return F.try_divide(F.col(value_col) - previous, previous)

    return fill_gaps(series.select(*by, MONTH, value_col), by).withColumns(
        {
            f"cumulative_{value_col}": F.sum(value_col).over(window),
            "month_growth": growth_rate(1),
            "year_growth": growth_rate(12),
        }
    )
