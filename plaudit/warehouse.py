"""Base and derived tables kept consistent across any sequence of deliveries, each applied in a separate run."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import deliveries
from plaudit.dataset import Dataset
from plaudit.deliveries import Delivery
from plaudit.functions.dates import month_end
from plaudit.functions.names import MALE
from plaudit.functions.text import tokens
from plaudit.operators.activity import monthly_counts
from plaudit.operators.enrich import union_posts
from plaudit.operators.joins import candidates, anti_join
from plaudit.runtime.scratch import materialise
from plaudit.sources.dump import FIELDS, ID_FIELDS, TABLE_NAMES
from plaudit.sources.stored import StoredTable

UNDATED = "undated"


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return distinct reviews, shuffling full rows only for duplicate IDs. IDs are hashed so that nulls match too."""
    id_hash = F.xxhash64("review_id").alias("_id")
    duplicate_ids = materialise(
        reviews.groupBy("review_id").count().filter("count > 1").select(id_hash),
        "repeated",
    )
    hashed_df = reviews.select("*", id_hash)
    deduplicated_df = (
        candidates(hashed_df, duplicate_ids, "_id")
        .distinct()
        .join(duplicate_ids, "_id", "left_semi")
    )
    return (
        anti_join(hashed_df, duplicate_ids, "_id")
        .unionByName(deduplicated_df)
        .drop("_id")
    )


class StoredRecords:
    """Base tables for the given record kinds, used during a refresh to find the rows that a delivery replaces.

    They are initialised from a dataset's tables. Derived tables are updated first and these base tables last.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **columns_by_kind: Sequence[str]
    ):
        self.columns = columns_by_kind
        keys = {
            kind: [ID_FIELDS[kind]] if kind in ID_FIELDS else []
            for kind in columns_by_kind
        }
        self.tables = {
            kind: StoredTable(spark, f"{folder}/{TABLE_NAMES[kind]}", key)
            for kind, key in keys.items()
        }

    def start_from(self, dataset: Dataset) -> None:
        """Initialise any missing tables from the dataset, deduplicating reviews."""
        for kind, table in self.tables.items():
            if not table.exists():
                df = dataset.raw(TABLE_NAMES[kind]).select(*self.columns[kind])
                table.replace(_deduplicate_reviews(df) if kind == "review" else df)

    def within(self, dataset: Dataset, before_label: str | None = None) -> Dataset:
        """Return the dataset backed by these tables, at their latest version or the one preceding `before_label`."""
        return dataset.replacing(
            **{
                TABLE_NAMES[kind]: table.read(before_label)
                for kind, table in self.tables.items()
            }
        )

    def require_in_step(self, delivery: Delivery, *derived_tables: StoredTable) -> None:
        """Raise if another delivery has been committed to only some of the tables."""
        labels = [
            {commit.label for commit in table.commits()}
            for table in (*derived_tables, *self.tables.values())
        ]
        if (
            incomplete_labels := set.union(*labels)
            - set.intersection(*labels)
            - {delivery.label}
        ):
            raise RuntimeError(
                f"the delivery {min(incomplete_labels)} was left unfinished; apply it again first"
            )

    def add(self, delivery: Delivery) -> None:
        for kind, table in self.tables.items():
            df = delivery.latest(kind) if table.key else delivery.tips()
            table.add(df.select(*self.columns[kind]), delivery.label)


class Warehouse:
    """A folder containing all four base tables, their monthly counts and their labelled corpus.

    The dataset supplies the name and country lookups, and the initial tables if the folder is new.
    """

    def __init__(self, dataset: Dataset, folder: str):
        self.source = dataset
        self.records = StoredRecords(dataset.spark, folder, **FIELDS)
        self.counts = StoredTable(
            dataset.spark, f"{folder}/monthly_counts", ["source", "month_end"]
        )
        self.corpus = StoredTable(dataset.spark, f"{folder}/corpus", ["review_id"])
        self.records.start_from(dataset)
        if not self.counts.exists():
            self.counts.replace(monthly_counts(self.dataset().posts()))
        if not self.corpus.exists():
            self.corpus.replace(self.dataset().labelled_corpus())

    def dataset(self) -> Dataset:
        """Return the current dataset, including all deliveries applied so far."""
        return self.records.within(self.source)

    def apply(self, delivery: Delivery) -> None:
        """Apply a delivery to all tables idempotently, completing it if it was only partially applied."""
        self.records.require_in_step(delivery, self.counts, self.corpus)
        previous_snapshot = self.records.within(self.source, delivery.label)
        deliveries.update_monthly_counts(
            self.counts, delivery, previous_snapshot.raw("reviews")
        )
        deliveries.update_corpus(self.corpus, delivery, previous_snapshot)
        self.records.add(delivery)

    def summary(self) -> DataFrame:
        """Return current post and corpus counts per `period`: a month as `yyyy-MM`, or `undated`."""
        snapshot = self.dataset()
        undated_df = union_posts(reviews=snapshot.reviews, tips=snapshot.tips).filter(
            F.isnull("month_end")
        )
        corpus_df = self.corpus.read().select(
            "review_id", "gender", F.array_size(tokens("review")).alias("words")
        )
        review_months = snapshot.raw("reviews").select(
            "review_id", month_end("date").alias("month_end")
        )
        dfs = (
            self.counts.read(),
            undated_df.selectExpr("source", "1 AS posts"),
            corpus_df.join(review_months, "review_id"),
        )

        def sum_posts(source: str) -> Column:
            return F.zeroifnull(
                F.sum(F.when(F.col("source") == source, F.col("posts")))
            )

        period = F.coalesce(
            F.date_format("month_end", "yyyy-MM"), F.lit(UNDATED)
        ).alias("period")
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        return combined_df.groupBy(period).agg(
            sum_posts("reviews").alias("review_count"),
            sum_posts("tips").alias("tip_count"),
            F.count("review_id").alias("corpus_reviews"),
            F.count_if(F.col("gender") == MALE).alias("corpus_male"),
            F.zeroifnull(F.sum("words")).alias("corpus_words"),
        )
