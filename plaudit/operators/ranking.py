"""Ranking and row numbering without shuffling a large group into a single task."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.runtime.scratch import materialise


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `rank_col`.

    Spark limits each group before the shuffle as long as `k` is within `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_col` and dropping that column.

    Duplicates are partially aggregated before the shuffle.
    """
    # One aggregate per column lets Spark prune unused columns.
    latest_values = (
        F.max_by(column, version_col).alias(column)
        for column in df.columns
        if column not in key_cols
    )
    return df.groupBy(*key_cols).agg(*latest_values).drop(version_col)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 in a total order, using a range-partitioned sort."""
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    return number_sorted_runs(sorted_df, ["_range"], output_col).drop("_range")


def number_sorted_runs(
    df: DataFrame, run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 across sorted runs without shuffling the rows.

    Each run must be a contiguous, sorted block of rows within one partition. Runs are ordered by `run_cols`.
    Only one row per run is collected to the driver, and there are about as many runs as tasks.
    """
    indexed_df = materialise(
        df.withColumn("_place", F.monotonically_increasing_id()), "numbered"
    )
    runs = (
        indexed_df.groupBy(*run_cols)
        .agg(F.count("*").alias("size"), F.max("_place").alias("last"))
        .toArrow()
    )
    runs = runs.sort_by([(column, "ascending") for column in run_cols])
    offsets = runs.select(run_cols).append_column(
        "_shift", pc.subtract(pc.cumulative_sum(runs["size"]), runs["last"])
    )
    return indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), list(run_cols)
    ).select(*df.columns, (F.col("_place") + F.col("_shift")).alias(output_col))
