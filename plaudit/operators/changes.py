"""Upserts and change detection for incremental batches of new and updated records.

`incoming` DataFrames have one row per id. A batch is small relative to the existing data, so existing text is
filtered or hashed map-side rather than shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.functions.dates import month_end
from plaudit.functions.text import digest
from plaudit.operators.joins import (
    candidates,
    join_dimensions,
    prefilter_by_keys,
    anti_join,
)


def upsert_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert `incoming` into `existing`, replacing rows that match on `key` and inserting the rest."""
    return anti_join(existing, incoming, key).unionByName(incoming)


def filter_new_or_changed(
    existing: DataFrame, incoming: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that match no existing row on both `key` and `compare_cols`."""
    row_hash = with_pushdown_barrier(digest(F.to_json(F.struct(*compare_cols)))).alias(
        "_version"
    )
    existing_hashes = prefilter_by_keys(existing, incoming, key).select(key, row_hash)
    return (
        incoming.select("*", row_hash)
        .join(existing_hashes, [key, "_version"], "left_anti")
        .select(incoming.columns)
    )


def upsert_outcomes(
    existing: DataFrame, upserted: DataFrame, key: str, tracked_cols: Sequence[str] = ()
) -> DataFrame:
    """Return every row after an upsert with its `outcome` and the previous value of each column in `tracked_cols`."""
    previous_cols = [
        F.col(column).alias(f"previous_{column}") for column in tracked_cols
    ]
    unchanged = existing.join(upserted.select(key), key, "left_anti")
    replaced = prefilter_by_keys(existing, upserted, key).select(
        key, *previous_cols, F.lit("updated").alias("outcome")
    )
    changed = upserted.join(replaced, key, "left").fillna("inserted", ["outcome"])
    return unchanged.select(
        "*", *previous_cols, F.lit("unchanged").alias("outcome")
    ).unionByName(changed)


def compute_monthly_count_deltas(
    existing_reviews: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Return the (source, month_end, posts) deltas a batch applies to monthly counts of tips and distinct reviews."""
    incoming_ids = reviews.select("review_id")
    candidate_reviews = candidates(
        existing_reviews.select("review_id", "date"), incoming_ids, "review_id"
    )
    replaced = join_dimensions(
        candidate_reviews, "left_semi", existing_reviews, review_id=incoming_ids
    ).distinct()

    def to_deltas(posts: DataFrame, source: str, delta: int) -> DataFrame:
        return posts.select(F.lit(source), month_end("date"), F.lit(delta)).toDF(
            "source", "month_end", "step"
        )

    return (
        to_deltas(reviews, "reviews", 1)
        .unionByName(to_deltas(replaced, "reviews", -1))
        .unionByName(to_deltas(tips, "tips", 1))
        .groupBy("source", "month_end")
        .agg(F.sum("step").alias("posts"))
        .filter(F.isnotnull("month_end") & (F.col("posts") != 0))
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str, delete_flag_col: str
) -> DataFrame:
    """Return inserted, updated and deleted rows. Deleted rows keep their old values and have `delete_flag_col` set."""
    values = F.struct(*(column for column in old.columns if column != key))
    joined = old.select(key, values.alias("_old")).join(
        new.select(key, values.alias("_new")), key, "full"
    )
    return (
        joined.filter(~F.col("_old").eqNullSafe(F.col("_new")))
        .withColumn("_row", F.coalesce("_new", "_old"))
        .select(key, "_row.*", F.isnull("_new").alias(delete_flag_col))
    )
