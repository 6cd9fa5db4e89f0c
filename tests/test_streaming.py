"""Tests for streaming jobs across micro-batches, restarts and mid-batch failures."""

import shutil
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plaudit import Dialect, open_tables
from plaudit.plans import streams
from plaudit.sources.tables import SCHEMAS, read_table
from plaudit.streaming import jobs
from tests.support import (
    assert_same_rows,
    run_expected_sql,
    make_dataframe,
    fail_before_commit,
    to_tuples,
    write_table,
)

JAN, FEB = date(2016, 1, 31), date(2016, 2, 29)


@pytest.fixture
def dataset(spark, odd_dir):
    """Open the test dataset: u0 is female, u2 is male, b0 is in the USA, b3 is in Canada and b7 has no country."""
    return open_tables(spark, odd_dir)


def review(review_id, user="u0", business="b0", day="2016-01-05", text="two words"):
    return review_id, user, business, day, 5, text


def deliver(job, **rows_by_table):
    for table_name in job.inputs:
        write_table(
            f"{job.inbox(table_name)}/{uuid.uuid4().hex}/rows.parquet",
            table_name,
            rows_by_table.get(table_name, ()),
        )
    job.catch_up()


def uncommit_last_batch(job):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_late_and_duplicate_reviews_are_counted_once(dataset, tmp_path):
    job = jobs.MonthlyReviews(dataset, str(tmp_path))
    deliver(job, reviews=[review(1), review(1), review(2, day="2016-02", text=None)])
    assert_same_rows(job.result(), [(JAN, 1, 2), (FEB, 1, 0)])
    uncommit_last_batch(job)
    deliver(
        job,
        reviews=[
            review(1),
            review(3),
            review(4, day="2001-01-01"),
            review(5, day="never"),
        ],
    )
    assert_same_rows(
        job.result(), [(JAN, 2, 4), (FEB, 1, 0), (date(2001, 1, 31), 1, 2)]
    )


def test_daily_counts_omit_day_until_both_genders_are_present(dataset, tmp_path):
    job = jobs.DailyGenderCounts(dataset, str(tmp_path))
    deliver(job, reviews=[review(1), review(1)])
    assert job.result().isEmpty()
    uncommit_last_batch(job)
    deliver(
        job, reviews=[review(2, user="u2")], tips=[("u2", None, "2016-01-05", None)]
    )
    assert to_tuples(job.result()) == [("reviews", date(2016, 1, 5), 1, 2)]


def test_cohort_includes_earlier_reviews_of_new_member_after_restart(dataset, tmp_path):
    job = jobs.CohortActivity(dataset, str(tmp_path))
    deliver(job, reviews=[review(1, business="b7"), review(2, day="2016-02-01")])
    with fail_before_commit("/series/"), pytest.raises(StreamingQueryException):
        deliver(
            job,
            reviews=[
                review(3, business="b3", day=None),
                review(4, business=None),
                review(4, business=None),
            ],
        )
    job.catch_up()
    assert_same_rows(
        job.result(),
        [
            (cohort, *month_stats)
            for cohort in ("USA", "CAN")
            for month_stats in [(JAN, 3, 0.75), (FEB, 1, 0.25)]
        ],
    )


def test_state_row_count_is_bounded_by_user_groups(dataset, tmp_path, monkeypatch):
    monkeypatch.setattr("plaudit.streaming.members.USER_GROUPS", 3, raising=False)
    job = jobs.CohortActivity(dataset, str(tmp_path))
    users = [f"user{n}" for n in range(60)]
    deliver(job, reviews=[review(1, user=user, business="b7") for user in users])
    later_reviews = [review(2, user=user, day="2016-02-01") for user in users[:20]]
    job.deliver(
        "reviews",
        dataset.spark.createDataFrame(later_reviews, dataset.raw("reviews").schema),
        "later",
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert_same_rows(job.result(), [("USA", JAN, 20, 0.5), ("USA", FEB, 20, 0.5)])


def test_plural_merges_with_singular_from_later_batch(dataset, tmp_path):
    job = jobs.TipCloud(dataset, str(tmp_path))
    deliver(job, tips=[(None, None, None, "tacos tacos fries")])
    assert_same_rows(job.result(), [("tacos", 2, 1, 1.0), ("fries", 1, 2, 0.5)])
    with fail_before_commit(), pytest.raises(StreamingQueryException):
        deliver(job, tips=[(None, None, None, "Taco taco")])
    job.catch_up()
    assert_same_rows(job.result(), [("taco", 4, 1, 1.0), ("fries", 1, 2, 0.25)])


def test_ingest_recovers_from_partially_committed_batch(dataset, tmp_path):
    job = jobs.DumpIngest(dataset, str(tmp_path))
    with fail_before_commit("/quarantine/"), pytest.raises(StreamingQueryException):
        deliver(job, dump_lines=[(1, "tip", "{}"), (2, "tip", "{}"), (3, "user", "{}")])
    job.catch_up()
    assert_same_rows(
        job.result().select("line_id", "status"), [(1, "ok"), (2, "ok"), (3, "no_id")]
    )


def test_redelivered_raw_files_are_ingested_once(dataset, tmp_path):
    (tmp_path / "tip.json").write_text('{"body": "new"}\n\n')
    job = jobs.DumpIngest(dataset, str(tmp_path / "job"), Dialect({"text": "body"}))
    for _ in range(2):
        job.deliver_dump(str(tmp_path))
    job.catch_up()
    assert_same_rows(
        job.result().select("line_id", "status", "text"),
        [(1, "ok", "new"), (2, "blank", None)],
    )


def test_running_job_picks_up_new_files(dataset, tmp_path):
    job = jobs.GrowingCorpus(dataset, str(tmp_path))
    batches = [
        [review(9, text="First!")],
        [review(1, text="First!"), review(2, text="first")],
    ]
    query = job.start()
    try:
        for batch_index, rows in enumerate(batches):
            job.deliver(
                "reviews",
                make_dataframe(job.spark, SCHEMAS["reviews"], rows),
                f"part-{batch_index}",
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(), [("First!", "first", 9, 0, 5), ("first", "first", 2, 0, 5)]
    )


@pytest.mark.parametrize(
    "kind", [jobs.DailyGenderCounts, jobs.CohortActivity, jobs.GrowingCorpus]
)
def test_later_batch_does_not_rescan_earlier_rows_or_static_tables(
    spark, odd_dir, tmp_path, kind
):
    tables_dir = shutil.copytree(odd_dir, tmp_path / "tables")
    job = kind(open_tables(spark, str(tables_dir)), str(tmp_path / "job"))
    deliver(job, reviews=[review(1)])
    initial_rows = to_tuples(job.result())

    # Corrupt every Parquet file except the running totals during the second batch so that any rescan fails.
    paths = [
        path
        for path in tmp_path.rglob("*.parquet")
        if not {"counts", "series"} & {*path.parts}
    ]
    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    deliver(
        job,
        reviews=[
            review(2, business="b3"),
            review(3, user="u2"),
            review(4, text="other"),
        ],
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert job.result().count() == len(initial_rows) + 1


def test_failed_backfill_can_be_rerun(spark, odd_dir, tmp_path):
    with fail_before_commit("batch_1"), pytest.raises(StreamingQueryException):
        streams.stream_monthly_activity(spark, odd_dir, str(tmp_path))
    counts_df = streams.stream_monthly_activity(spark, odd_dir, str(tmp_path))
    assert_same_rows(counts_df, run_expected_sql("stream_monthly_activity", odd_dir))


def test_backfilled_corpus_contains_each_text_once(spark, odd_dir, odd_corpus):
    reviews_by_id = {
        row.review_id: row for row in read_table(spark, odd_dir, "reviews").collect()
    }
    gender_by_user = dict(
        to_tuples(
            run_expected_sql("enrich_users", odd_dir).select(["user_id", "gender"])
        )
    )
    rows = streams.stream_labelled_corpus(spark, odd_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(reviews_by_id[row[0]].text, row[1]) for row in odd_corpus],
    )
    for row in rows:
        source = reviews_by_id[row.review_id]
        assert (row.text, row.stars, row.gender) == (
            source.text,
            source.stars,
            gender_by_user[source.user_id],
        )
