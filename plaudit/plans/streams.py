"""Jobs that set up a streaming job and backfill it with historical data from the data directory.

The backfill runs in chunks, and the job stops and resumes from its checkpoint after each one. Afterwards,
`StreamJob.start` can process live files using the same `output` directory.
"""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import open_tables
from plaudit.learning.classifier import RatingModel
from plaudit.plans import models
from plaudit.runtime.scratch import new_scratch_path
from plaudit.streaming import jobs
from plaudit.streaming.base import StreamJob


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of JSON lines into typed tables and a quarantine table, exactly once across restarts."""
    ledger_df = _backfill(jobs.DumpIngest, spark, data_dir, output)
    return ledger_df.select("line_id", "kind", "status", "user_id", "business_id")


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update monthly review counts from a stream with late and duplicate reviews."""
    return _backfill(jobs.MonthlyReviews, spark, data_dir, output)


def stream_gender_counts_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily male and female counts from the review and tip streams."""
    return _backfill(jobs.DailyGenderCounts, spark, data_dir, output)


def stream_cohort_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update cohort time series from a review stream, adding a user's past activity when they join a cohort."""
    return _backfill(jobs.CohortActivity, spark, data_dir, output)


def stream_labelled_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally build the labelled corpus from a review stream, deduplicating on the raw text."""
    return _backfill(jobs.GrowingCorpus, spark, data_dir, output)


def stream_word_cloud(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the word cloud from a stream of tips."""
    return _backfill(jobs.TipCloud, spark, data_dir, output)


def stream_score_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the rating classifier once, then predict the star rating of each incoming review."""
    output_dir = output or new_scratch_path(spark, "stream")
    if not RatingModel.is_saved(spark, f"{output_dir}/model"):
        models.train_on_tables(spark, data_dir).model.save(spark, f"{output_dir}/model")
    return _backfill(jobs.ReviewScores, spark, data_dir, output_dir)


def _backfill(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return job_cls(
        open_tables(spark, data_dir), output or new_scratch_path(spark, "stream")
    ).backfill()
