"""Exact deduplication that avoids skew by keeping very frequent texts out of the shuffle.

A Misra-Gries summary finds candidate heavy-hitter digests. Confirmed heavy hitters are deduplicated by broadcasting
their canonical rows. All remaining groups are known to be small, so they can safely be shuffled by digest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.columns import text_hash, text_or_empty
from plaudit.llm.selection import filter_kept_documents
from plaudit.runtime.scratch import materialise
from plaudit.runtime.sizing import shuffle_partitions

MIN_COUNTERS = 1024
# Partial summaries are computed over blocks of this many rows per counter.
ROWS_PER_COUNTER = 64
# Matches any whitespace run except a single space, which is already normalised.
IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

EXACT_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def find_exact_duplicate_groups(
    docs: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash`.

    Texts are compared after collapsing each whitespace run to a single space; null text is treated as empty.
    Exactly one row per group is kept, even among identical rows: one with the smallest id, with nulls sorted last.
    Other columns are ignored. At most `counters` canonical rows are broadcast, and no shuffled group holds more than
    `1 / counters` of all rows; by default that is less than half a shuffle partition.
    """
    return _mark_duplicates(*_compute_digests_and_heavy_hitters(docs, counters))


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the full rows kept by `find_exact_duplicate_groups`. Duplicates of heavy hitters are dropped map-side."""
    rows, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    canonical_ids = F.broadcast(
        heavy_hitters.select(
            F.col("digest").alias("common"), F.col("winner.doc_id").alias("winner_id")
        )
    )

    def drop_heavy_hitter_duplicates(df: DataFrame, digest: Column) -> DataFrame:
        is_duplicate = (digest == canonical_ids["common"]) & ~F.col(
            "doc_id"
        ).eqNullSafe(canonical_ids["winner_id"])
        return df.join(canonical_ids, is_duplicate, "left_anti")

    marked_rows = _mark_duplicates(
        drop_heavy_hitter_duplicates(rows, F.col("digest")), heavy_hitters
    )
    return filter_kept_documents(
        drop_heavy_hitter_duplicates(docs, _digest()), marked_rows
    )


def _digest() -> Column:
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(), IRREGULAR_SPACE, " "), 256))


def _canonical_row() -> Column:
    return F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row"))


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, counters: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return a narrow digest row per document, and the exact `winner` and `group_size` of each heavy hitter."""
    counters = counters or max(MIN_COUNTERS, 2 * shuffle_partitions(docs.sparkSession))
    rows = docs.select(
        "doc_id",
        _digest().alias("digest"),
        text_hash(),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialise(rows, "digests")
    fingerprint = F.xxhash64("digest")
    heavy_hitters = (
        rows.join(
            F.broadcast(find_frequent_items(rows, fingerprint, counters)),
            fingerprint == F.col("item"),
            "left_semi",
        )
        .groupBy("digest")
        .agg(_canonical_row().alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, rows.count() // (counters + 1)))
    )
    return rows, materialise(heavy_hitters, "heavy")


def _mark_duplicates(rows: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    window = Window.partitionBy("digest")
    infrequent = rows.join(F.broadcast(heavy_hitters), "digest", "left_anti")
    infrequent = infrequent.withColumns(
        {
            "winner": _canonical_row().over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return infrequent.unionByName(
        rows.join(F.broadcast(heavy_hitters), "digest")
    ).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def find_frequent_items(rows: DataFrame, item: Column, counters: int) -> DataFrame:
    """Compute a Misra-Gries summary with at most `counters` rows of `item` and `count`.

    For n rows, counts are never overestimated and are underestimated by at most `n / (counters + 1)`, so every item
    more frequent than that is included. Blocks of rows are summarised independently and then merged (Agarwal et al.,
    "Mergeable summaries", 2012).
    """
    block = F.floor(F.monotonically_increasing_id() / (counters * ROWS_PER_COUNTER))
    counts = (
        rows.select(block.alias("block"), item.alias("item"))
        .repartition("block")
        .groupBy("block", "item")
        .count()
    )
    rank_window = Window.partitionBy("block").orderBy(F.desc("count"))
    block_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = _decrement_counts(
        counts, F.zeroifnull(F.nth_value("count", counters + 1).over(block_window))
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    # At most `counters` items can exceed this fraction of the total, so no global sort is needed.
    return _decrement_counts(
        merged, merged.agg(F.floor(F.sum("count") / (counters + 1))).scalar()
    )


def _decrement_counts(counts: DataFrame, decrement: Column) -> DataFrame:
    return counts.select("item", (F.col("count") - decrement).alias("count")).filter(
        "count > 0"
    )
