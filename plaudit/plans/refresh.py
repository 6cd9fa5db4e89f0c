"""Incremental jobs that apply the dump in `data_dir` to a stored result, creating it first if it does not exist.

The tables in `data_dir` are read only for the initial load. The state needed by later deliveries is stored with
the result, so successive dumps can be applied to the same `output`.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plaudit import deliveries
from plaudit.dataset import Dataset, open_tables
from plaudit.operators.activity import monthly_counts
from plaudit.operators.enrich import enrich_posts, union_posts
from plaudit.runtime.scratch import new_scratch_path
from plaudit.runtime.sizing import repartition_if_small
from plaudit.sources.dump import FIELDS, Dialect, read_dump
from plaudit.sources.stored import StoredTable
from plaudit.sources.tables import lines_path, read_table
from plaudit.warehouse import StoredRecords, Warehouse


def upsert_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Upsert new and edited reviews into the enriched reviews table."""
    table = _stored(
        spark,
        output,
        lambda: enrich_posts(read_table(spark, data_dir, "reviews").distinct()),
        "review_id",
    )
    return deliveries.upsert_reviews(
        table, _read_delivery(spark, data_dir, dialect, "review")
    ).drop("day")


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Upsert new and renamed users into the enriched users table, re-inferring their gender."""
    dataset = open_tables(spark, data_dir)
    table = _stored(spark, output, lambda: dataset.users, "user_id")
    merged = deliveries.upsert_users(
        table, _read_delivery(spark, data_dir, dialect, "user"), dataset.name_dictionary
    )
    return merged.drop("member_since", "name_key")


def refresh_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Update the stored monthly counts from a delivery, including late-arriving posts and posts whose date changed."""
    dataset = open_tables(spark, data_dir)

    def build_initial_counts() -> DataFrame:
        reviews = dataset.reviews.select("review_id", "month_end").distinct()
        return monthly_counts(union_posts(reviews=reviews, tips=dataset.tips))

    table = _stored(spark, output, build_initial_counts, "source", "month_end")
    delivery = _read_delivery(spark, data_dir, dialect, "review", "tip")
    with _open_prior_state(
        delivery, table, dataset, review=("review_id", "date")
    ) as prior_state:
        return deliveries.refresh_monthly_counts(
            table, delivery, prior_state.raw("reviews")
        )


def refresh_labelled_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Update the stored corpus after a delivery changes reviews, users and businesses, and report the changes."""
    dataset = open_tables(spark, data_dir)
    kinds = ("review", "user", "business")
    table = _stored(spark, output, dataset.labelled_corpus, "review_id")
    delivery = _read_delivery(spark, data_dir, dialect, *kinds)
    with _open_prior_state(
        delivery, table, dataset, **{kind: FIELDS[kind] for kind in kinds}
    ) as prior_state:
        return deliveries.refresh_corpus(table, delivery, prior_state)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Apply a delivery to the stored tables, monthly counts and corpus together, and summarise them by month."""
    warehouse = Warehouse(
        open_tables(spark, data_dir), output or new_scratch_path(spark, "warehouse")
    )
    warehouse.apply(_read_delivery(spark, data_dir, dialect, *FIELDS))
    return warehouse.summary()


def _stored(
    spark: SparkSession,
    output: str | None,
    starting_rows: Callable[[], DataFrame],
    *key: str,
) -> StoredTable:
    table = StoredTable(spark, output or new_scratch_path(spark, "table"), key)
    if not table.exists():
        table.replace(starting_rows())
    return table


@contextmanager
def _open_prior_state(
    delivery: deliveries.Delivery,
    result: StoredTable,
    dataset: Dataset,
    **columns_by_kind: Sequence[str],
) -> Iterator[Dataset]:
    """Yield a snapshot of the dataset that reflects all earlier deliveries to `result`.

    `delivery` is added to the state on successful exit, after the caller has applied it to `result`.
    """
    state = StoredRecords(dataset.spark, f"{result.path}/state", **columns_by_kind)
    state.start_from(dataset)
    state.require_in_step(delivery, result)
    yield state.within(dataset, delivery.label)
    state.add(delivery)


def _read_delivery(
    spark: SparkSession, data_dir: str, dialect: Dialect, *kinds: str
) -> deliveries.Delivery:
    """Read the given record kinds from the dump as a delivery. Other kinds are filtered out before parsing."""
    lines = read_dump(spark, lines_path(spark, data_dir, "dump_lines"))
    return deliveries.Delivery.of(
        repartition_if_small(lines.filter(lines["kind"].isin(*kinds))), dialect
    )
