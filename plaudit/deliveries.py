"""Apply an incremental dump (a delivery) to stored tables.

Each step writes only the changes, labelled with the delivery's content fingerprint. Steps are idempotent:
retrying after an interruption or receiving a duplicate delivery leaves the table unchanged and returns the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.dataset import Dataset
from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.functions.text import digest
from plaudit.operators import changes, enrich
from plaudit.operators.joins import candidates, join_dimensions, bloom_semi_join
from plaudit.operators.ranking import latest_per_key
from plaudit.runtime.scratch import materialise
from plaudit.sources import dump
from plaudit.sources.stored import DELETED, StoredTable


@dataclass(frozen=True)
class Delivery:
    """A dump's validated lines, parsed once, and the label that tables use as its idempotency key."""

    validated: DataFrame
    label: str

    @classmethod
    def of(cls, lines: DataFrame, dialect: dump.Dialect = dump.Dialect()) -> "Delivery":
        validated = materialise(
            dump.validate(lines, dialect).drop("line"), "delivery", ["kind"]
        )
        return cls(validated, dump.content_fingerprint(lines))

    def latest(self, kind: str) -> DataFrame:
        """Return the latest valid record for each review, user or business, by line order."""
        return latest_per_key(
            dump.records(self.validated, kind, "line_id"),
            [dump.ID_FIELDS[kind]],
            "line_id",
        )

    def ids(self, kind: str) -> DataFrame:
        return (
            dump.records(self.validated, kind).select(dump.ID_FIELDS[kind]).distinct()
        )

    def tips(self) -> DataFrame:
        """Return all valid tips. Tips have no id, so every record is treated as an insert."""
        return dump.records(self.validated, "tip")

    def applied_to(self, dataset: Dataset) -> Dataset:
        """Return a copy of `dataset` with this delivery applied."""
        tables = {"tips": dataset.raw("tips").unionByName(self.tips())}
        for kind, key in dump.ID_FIELDS.items():
            name = dump.TABLE_NAMES[kind]
            tables[name] = changes.upsert_rows(
                dataset.raw(name), self.latest(kind), key
            )
        return dataset.replacing(**tables)


def upsert_reviews(table: StoredTable, delivery: Delivery) -> DataFrame:
    """Upsert incoming reviews into an enriched reviews table and return every row with its `outcome`."""
    return _upsert_delivery(
        table, enrich.enrich_posts(delivery.latest("review")), "review", delivery.label
    )


def upsert_users(
    table: StoredTable, delivery: Delivery, name_dictionary: DataFrame
) -> DataFrame:
    """Upsert incoming users into an enriched users table and return every row with `outcome` and `previous_gender`."""
    incoming = enrich.enrich_users(delivery.latest("user"), name_dictionary)
    return _upsert_delivery(
        table, incoming, "user", delivery.label, previous=["gender"]
    )


def _upsert_delivery(
    table: StoredTable,
    incoming: DataFrame,
    kind: str,
    label: str,
    previous: Sequence[str] = (),
) -> DataFrame:
    key = dump.ID_FIELDS[kind]
    existing = table.read(before=label)
    table.add(
        changes.filter_new_or_changed(existing, incoming, key, dump.FIELDS[kind]), label
    )
    return changes.upsert_outcomes(existing, table.read_added(label), key, previous)


def update_monthly_counts(
    table: StoredTable, delivery: Delivery, reviews_before: DataFrame
) -> None:
    """Update a (source, month_end, posts) table for the months affected by a delivery."""
    if not table.has(delivery.label):
        deltas = changes.compute_monthly_count_deltas(
            reviews_before, delivery.latest("review"), delivery.tips()
        )
        table.accumulate(deltas, delivery.label)


def refresh_monthly_counts(
    table: StoredTable, delivery: Delivery, reviews_before: DataFrame
) -> DataFrame:
    """Run `update_monthly_counts` and return all counts before and after the update."""
    update_monthly_counts(table, delivery, reviews_before)
    counts_before = table.read(before=delivery.label).withColumnRenamed(
        "posts", "posts_before"
    )
    return counts_before.join(
        table.read().withColumnRenamed("posts", "posts_after"), table.key, "full"
    ).fillna(0)


def update_corpus(
    table: StoredTable, delivery: Delivery, dataset_before: Dataset
) -> None:
    """Incrementally update a stored labelled corpus.

    Reviews are deduplicated only against reviews with the same text, so the corpus rules are reapplied only to
    texts affected by the delivery. A few unaffected texts may be included as false positives, but all their duplicates
    are included too, so their results do not change.
    """
    if table.has(delivery.label):
        return
    dataset_after = delivery.applied_to(dataset_before)
    hashed_reviews = dataset_after.raw("reviews").withColumn(
        "digest", with_pushdown_barrier(digest("text"))
    )
    affected_digests = _get_affected_digests(delivery, dataset_before.raw("reviews"))
    affected = bloom_semi_join(hashed_reviews, affected_digests, "digest")
    if affected is None:
        affected = join_dimensions(hashed_reviews, "left_semi", digest=affected_digests)
    affected = materialise(affected.drop("digest"), "affected")

    ids = materialise(
        affected.select("review_id").unionByName(delivery.ids("review")).distinct(),
        "ids",
    )
    old_snapshot = candidates(table.read(), ids, "review_id").join(
        ids, "review_id", "left_semi"
    )
    new_snapshot = dataset_after.replacing(reviews=affected).labelled_corpus()
    table.add(
        changes.diff_snapshots(old_snapshot, new_snapshot, "review_id", DELETED),
        delivery.label,
    )


def refresh_corpus(
    table: StoredTable, delivery: Delivery, dataset_before: Dataset
) -> DataFrame:
    """Run `update_corpus` and return the added, changed and removed rows."""
    update_corpus(table, delivery, dataset_before)
    changed_rows = table.read_added(delivery.label, with_deleted=True)
    existing_ids = table.read(before=delivery.label).select(
        "review_id", F.lit(True).alias("existed")
    )
    outcome = (
        F.when(F.col(DELETED), "removed")
        .when(F.col("existed"), "changed")
        .otherwise("added")
    )
    return changed_rows.join(existing_ids, "review_id", "left").select(
        "review_id", outcome.alias("outcome"), "review", "gender", "stars"
    )


def _get_affected_digests(delivery: Delivery, stored_reviews: DataFrame) -> DataFrame:
    """Return text digests of incoming reviews and of stored reviews whose id, user or business is in the delivery."""
    text_digest = digest("text").alias("digest")
    digests = dump.records(delivery.validated, "review").select(text_digest)
    for kind, key in dump.ID_FIELDS.items():
        ids = dump.records(delivery.validated, kind).select(key)
        stored = candidates(stored_reviews, ids, key).select(key, text_digest)
        digests = digests.union(
            join_dimensions(stored, "left_semi", stored_reviews, **{key: ids}).select(
                "digest"
            )
        )
    return materialise(digests.distinct(), "texts")
