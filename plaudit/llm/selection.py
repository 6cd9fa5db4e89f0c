"""Filter full documents using keep/drop decisions computed on a narrow projection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.runtime.scratch import materialise


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `docs` for each (`doc_id`, `text_hash`) marked as `kept` in `decisions`.

    `decisions` has one row per document. Only ids with a dropped row are joined, which avoids shuffling the text
    whenever those ids are small enough to broadcast.
    """
    id_stats = decisions.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or("kept").alias("wins")
    )
    affected_ids = materialise(
        id_stats.filter("rows > 1 OR NOT wins").select(
            F.col("doc_id").alias("id"), "wins"
        ),
        "losers",
    )
    unaffected_docs = docs.join(
        affected_ids, docs["doc_id"].eqNullSafe(affected_ids["id"]), "left_anti"
    )
    duplicate_ids = affected_ids.filter("wins")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    kept_keys = decisions.filter("kept").join(
        duplicate_ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi"
    )
    kept_keys = materialise(kept_keys.select("doc_id", "text_hash"), "winners")
    hash_matches = F.xxhash64(docs["text"].cast("string")) == kept_keys["text_hash"]
    matched_docs = docs.join(
        kept_keys,
        docs["doc_id"].eqNullSafe(kept_keys["doc_id"]) & hash_matches,
        "left_semi",
    )
    return unaffected_docs.union(matched_docs.dropDuplicates(["doc_id", "text"]))
