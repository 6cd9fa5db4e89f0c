"""Test stored tables and incremental updates from deliveries."""

import json
import shutil
from datetime import date

import pytest

from plaudit import Dialect, deliveries, open_tables
from plaudit.operators.activity import monthly_counts
from plaudit.operators.enrich import enrich_posts, union_posts
from plaudit.plans import corpus, refresh
from plaudit.sources import stored
from plaudit.sources.stored import DELETED, StoredTable
from plaudit.sources.tables import SCHEMAS, read_table
from plaudit.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_expected_sql,
    make_dataframe,
    physical_plan,
    fail_before_commit,
    to_tuples,
    write_table,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), ["key"])


@pytest.fixture
def rows(spark):
    return lambda **values: make_dataframe(
        spark, "key string, n bigint", values.items()
    )


def test_later_commits_upsert_and_delete_rows(table, rows):
    table.replace(rows(a=1, b=2, c=3))
    table.add(rows(b=20, d=40), "first")
    table.add(rows(b=0, c=30).selectExpr("*", f"n = 0 AS {DELETED}"), "second")
    assert dict(to_tuples(table.read())) == {"a": 1, "c": 30, "d": 40}
    assert dict(to_tuples(table.read(before="second"))) == {
        "a": 1,
        "b": 20,
        "c": 3,
        "d": 40,
    }
    assert to_tuples(table.read_added("second")) == [("c", 30)]


def test_accumulate_is_idempotent_per_label_and_writes_only_affected_keys(table, rows):
    table.accumulate(rows(a=1, b=2, c=3), "first")
    for label in ("second", "second", "first"):
        table.accumulate(rows(a=5, b=-2), label)
    assert dict(to_tuples(table.read())) == {"a": 6, "c": 3}
    assert to_tuples(table.read_added("second")) == [("a", 6)]


def test_uncommitted_write_is_not_visible(table, rows):
    table.replace(rows(a=1))
    with fail_before_commit(), pytest.raises(InterruptedError):
        table.accumulate(rows(a=1), "delivery")
    assert to_tuples(table.read()) == [("a", 1)]
    table.accumulate(rows(a=1), "delivery")
    assert to_tuples(table.read()) == [("a", 2)]


def test_compaction_preserves_rows_and_labels(table, rows, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    for label in ("one", "two", "three", "one"):
        table.accumulate(rows(a=1), label)
    assert [commit.kind for commit in table.commits()] == [
        "added",
        "added",
        "added",
        "full",
    ]
    assert to_tuples(table.read()) == [("a", 3)]


def test_invalid_usage_raises_descriptive_errors(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="label"):
        table.add(rows(a=1), "../elsewhere")
    table.add(rows(a=1), "first")
    with pytest.raises(ValueError, match="key"):
        StoredTable(table.spark, table.path).read()


def test_rerun_replaces_corpora_and_preserves_unrelated_files(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    for _ in range(2):
        corpora_df = corpus.labelled_corpus_by_country(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        corpora_df, run_expected_sql("labelled_corpus_by_country", odd_dir)
    )
    assert "PartitionFilters: [isnotnull(country" in physical_plan(
        corpora_df.filter("country = 'UK'")
    )
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "name", ["upsert_reviews", "upsert_users", "refresh_monthly_activity"]
)
def test_delivery_retry_after_failure_is_idempotent(spark, odd_dir, tmp_path, name):
    job = getattr(refresh, name)
    with fail_before_commit("added"), pytest.raises(InterruptedError):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_dir, str(tmp_path)), run_expected_sql(name, odd_dir)
        )
    assert len(StoredTable(spark, str(tmp_path)).commits()) == 2


def test_incremental_corpus_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    for _ in range(2):
        changes_df = refresh.refresh_labelled_corpus(spark, odd_dir, str(tmp_path))
    assert_same_rows(changes_df, run_expected_sql("refresh_labelled_corpus", odd_dir))
    assert {row.outcome for row in changes_df.collect()} == {
        "added",
        "changed",
        "removed",
    }

    updated = deliveries.Delivery.of(
        read_table(spark, odd_dir, "dump_lines")
    ).applied_to(open_tables(spark, odd_dir))
    assert_same_rows(
        StoredTable(spark, str(tmp_path), ["review_id"]).read(),
        updated.labelled_corpus(),
    )


def test_replaying_earlier_delivery_is_noop(spark, tmp_path):
    def make_delivery(*dates):
        lines = [
            (i, "review", json.dumps({"review_id": i, "date": day}))
            for i, day in enumerate(dates)
        ]
        return deliveries.Delivery.of(
            make_dataframe(spark, SCHEMAS["dump_lines"], lines)
        )

    reviews = StoredTable(spark, str(tmp_path / "reviews"), ["review_id"])
    counts = StoredTable(spark, str(tmp_path / "counts"), ["source", "month_end"])
    reviews.replace(
        enrich_posts(
            make_dataframe(
                spark, SCHEMAS["reviews"], [(0, None, None, "2016-01", None, None)]
            )
        )
    )
    counts.replace(monthly_counts(union_posts(reviews=reviews.read())))

    first = make_delivery("2016-02", "2016-02")
    second = make_delivery("0001-01-01")
    for delivery in (first, second, first):
        deliveries.upsert_reviews(reviews, delivery)
        deliveries.refresh_monthly_counts(
            counts, delivery, reviews.read(before=delivery.label)
        )
    assert_same_rows(
        reviews.read().select("review_id", "date"), [(0, "0001-01-01"), (1, "2016-02")]
    )
    assert_same_rows(
        counts.read().drop("source"), [(date(1, 1, 31), 1), (date(2016, 2, 29), 1)]
    )


@pytest.fixture
def send(spark, odd_dir, tmp_path):
    """Return a function that runs a job on a new dump each call, always writing to the same output path.

    The base tables contain one distinct review, posted in January by a female user.
    """
    input_dir = shutil.copytree(odd_dir, tmp_path / "tables")
    write_table(
        input_dir / "reviews.parquet",
        "reviews",
        [(1, "u0", "b0", "2016-01-05", 5, "Fine!")] * 2,
    )
    write_table(input_dir / "tips.parquet", "tips", [])

    def run_job(job, *records):
        lines = [
            (line_id, kind, json.dumps(record))
            for line_id, (kind, record) in enumerate(records)
        ]
        write_table(input_dir / "dump_lines.parquet", "dump_lines", lines)
        return job(
            spark, str(input_dir), str(tmp_path / "stored"), Dialect({"date": "when"})
        )

    return run_job


def review(review_id, date_str, user="u0"):
    return "review", {
        "review_id": review_id,
        "user_id": user,
        "business_id": "b0",
        "when": date_str,
        "text": "Fine!",
    }


def test_updating_review_date_twice_leaves_no_stale_counts(spark, send, tmp_path):
    with fail_before_commit("state/reviews/0000000002"), pytest.raises(
        InterruptedError
    ):
        send(refresh.refresh_monthly_activity, review(1, "2016-02"))
    with pytest.raises(RuntimeError, match="unfinished"):
        send(refresh.refresh_monthly_activity, review(1, "2016-03"))
    for month in ("2016-02", "2016-03", "2016-02"):
        send(refresh.refresh_monthly_activity, review(1, month))
    counts = StoredTable(spark, str(tmp_path / "stored"), ["source", "month_end"])
    assert to_tuples(counts.read()) == [("reviews", date(2016, 3, 31), 1)]


def test_duplicate_is_promoted_when_later_delivery_removes_original(send):
    assert send(
        refresh.refresh_labelled_corpus, review(2, "2016-02", user="u2")
    ).isEmpty()
    changes_df = send(
        refresh.refresh_labelled_corpus, ("user", {"user_id": "u0", "name": "..."})
    )
    assert_same_rows(
        changes_df, [(1, "removed", "fine", 0, 5), (2, "added", "fine", 1, None)]
    )


def test_warehouse_matches_full_rebuild_after_failure_and_replay(
    spark, odd_dir, send, tmp_path
):
    first_batch = review(2, "never", user="u2"), ("tip", {"when": "2016-01"})
    with fail_before_commit("corpus/0000000002"), pytest.raises(InterruptedError):
        send(refresh.refresh_warehouse, *first_batch)
    for records in (first_batch, [review(1, "2016-03", user="nobody")], first_batch):
        summary_df = send(refresh.refresh_warehouse, *records)
    assert_same_rows(
        summary_df,
        [
            ("2016-01", 0, 1, 0, 0, 0),
            ("2016-03", 1, 0, 0, 0, 0),
            ("undated", 1, 0, 1, 1, 1),
        ],
    )
    warehouse = Warehouse(open_tables(spark, odd_dir), str(tmp_path / "stored"))
    assert_same_rows(warehouse.corpus.read(), warehouse.dataset().labelled_corpus())
    assert_same_rows(warehouse.counts.read(), warehouse.dataset().monthly_activity())
