"""Structured Streaming jobs.

State from earlier rows is kept in Spark's state store, so the cost of a micro-batch scales with its own size. Static
tables are prepared once, when a job is created.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.dataset import HOME_COUNTRY, Dataset
from plaudit.functions.text import digest, normalise
from plaudit.learning.classifier import RatingModel
from plaudit.operators import activity, enrich, terms
from plaudit.operators.joins import join_dimensions
from plaudit.operators.series import with_share
from plaudit.runtime.scratch import materialise
from plaudit.sources import dump
from plaudit.streaming.base import StreamJob
from plaudit.streaming.members import compute_cohort_increments
from plaudit.streaming.repeats import deduplicate_stream, deduplicate_wide_stream


class DumpIngest(StreamJob):
    """Loads incoming JSON lines into typed tables and quarantines invalid records."""

    inputs = ("dump_lines",)

    def __init__(
        self, dataset: Dataset, folder: str, dialect: dump.Dialect = dump.Dialect()
    ):
        super().__init__(dataset, folder)
        self.loaded = dump.LoadedDump(self.spark, folder, dialect)

    def deliver_dump(self, path: str) -> None:
        """Write a folder of JSON-lines files to the inbox, unless it already contains the same dump."""
        lines = dump.read_dump(self.spark, path)
        self.deliver("dump_lines", lines, dump.content_fingerprint(lines))

    def prepare(self, lines: DataFrame) -> DataFrame:
        return dump.validate(lines, self.loaded.dialect)

    def store(self, batch: DataFrame, label: str) -> None:
        self.loaded.load(batch, label)

    def result(self) -> DataFrame:
        return self.loaded.ledger()


class MonthlyReviews(StreamJob):
    """Counts distinct reviews and their words per month."""

    inputs = ("reviews",)
    keeps_state = True

    def __init__(self, dataset: Dataset, folder: str):
        super().__init__(dataset, folder)
        self.counts = self.table("counts", "month_end")

    def prepare(self, reviews: DataFrame) -> DataFrame:
        dated_reviews = enrich.enrich_posts(reviews).filter(F.isnotnull("month_end"))
        return deduplicate_stream(
            dated_reviews.select("review_id", "month_end", "word_count"), "review_id"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        total_words = F.sum(F.zeroifnull("word_count")).alias("total_words")
        self.counts.accumulate(
            batch.groupBy("month_end").agg(
                F.count("*").alias("review_count"), total_words
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class DailyGenderCounts(StreamJob):
    """Counts reviews and tips by male and female authors per day."""

    inputs = ("reviews", "tips")

    def __init__(self, dataset: Dataset, folder: str):
        super().__init__(dataset, folder)
        self.authors = materialise(dataset.authors, "authors")
        self.counts = self.table("counts", "source", "day")

    def prepare(self, reviews: DataFrame, tips: DataFrame) -> DataFrame:
        return enrich.enrich_posts(
            enrich.union_posts(reviews=reviews, tips=tips)
        ).select("source", "user_id", "day")

    def store(self, batch: DataFrame, label: str) -> None:
        self.counts.accumulate(
            activity.count_posts_by_gender(batch, self.authors, "day"), label
        )

    def result(self) -> DataFrame:
        """Return counts for days with both genders. Other days stay stored, since late data may complete them."""
        return activity.filter_periods_with_both_genders(self.counts.read())


class CohortActivity(StreamJob):
    """Counts monthly reviews per country cohort. Per-user counts are kept in state for users who join later."""

    inputs = ("reviews",)
    keeps_state = True

    def __init__(self, dataset: Dataset, folder: str):
        super().__init__(dataset, folder)
        self.places = materialise(dataset.places(), "places")
        self.series = self.table("series", "country", "month_end")

    def prepare(self, reviews: DataFrame) -> DataFrame:
        posts = enrich.enrich_posts(reviews).select(
            "user_id", "business_id", "month_end"
        )
        return compute_cohort_increments(
            join_dimensions(
                posts,
                "left",
                key_source=self.arrived("reviews"),
                business_id=self.places,
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.series.accumulate(
            batch.groupBy(self.series.key).agg(F.sum("posts").alias("posts")), label
        )

    def result(self) -> DataFrame:
        return with_share(self.series.read(), ["country"])


class GrowingCorpus(StreamJob):
    """Appends eligible reviews to a country's corpus, deduplicated by raw text."""

    inputs = ("reviews",)
    keeps_state = True

    def __init__(self, dataset: Dataset, folder: str, country: str = HOME_COUNTRY):
        super().__init__(dataset, folder)
        self.authors = materialise(dataset.authors, "authors")
        self.places = materialise(dataset.places(country), "places")
        self.corpus = self.table("corpus")

    def prepare(self, reviews: DataFrame) -> DataFrame:
        reviews_with_text = reviews.filter(F.isnotnull("text"))
        eligible_df = join_dimensions(
            reviews_with_text,
            key_source=self.arrived("reviews"),
            business_id=self.places,
            user_id=self.authors,
        )
        hashed_df = eligible_df.select(
            digest("text").alias("digest"), "text", "review_id", "gender", "stars"
        )
        return deduplicate_wide_stream(hashed_df, "digest")

    def store(self, batch: DataFrame, label: str) -> None:
        self.corpus.add(
            batch.select(
                "text",
                normalise("text").alias("review"),
                "review_id",
                "gender",
                "stars",
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.corpus.read()


class TipCloud(StreamJob):
    """Incrementally maintains the word cloud of all tips.

    Counts only increase, so the new top terms are among the previous top terms and those updated in the batch.
    """

    inputs = ("tips",)
    keeps_state = True

    def __init__(self, dataset: Dataset, folder: str):
        super().__init__(dataset, folder)
        self.stop_words = dataset.stop_words
        self.top = self.table("top_terms")

    def prepare(self, tips: DataFrame) -> DataFrame:
        return terms.count_terms(tips, "text", self.stop_words)

    def store(self, batch: DataFrame, label: str) -> None:
        candidates = batch
        if self.top.exists():
            candidates = batch.unionByName(
                self.top.read().select(batch.columns).join(batch, "stem", "left_anti")
            )
        self.top.replace(terms.top_terms(candidates))

    def result(self) -> DataFrame:
        return self.top.read().drop("stem")


class ReviewScores(StreamJob):
    """Appends a saved model's prediction for every distinct review with non-null text.

    The model is loaded from `model_folder`, which defaults to `<folder>/model`.
    """

    inputs = ("reviews",)
    keeps_state = True

    def __init__(self, dataset: Dataset, folder: str, model_folder: str | None = None):
        super().__init__(dataset, folder)
        self.model = RatingModel.load(self.spark, model_folder or f"{folder}/model")
        self.predictions = self.table("predictions")

    def prepare(self, reviews: DataFrame) -> DataFrame:
        reviews_with_text = reviews.filter(F.isnotnull("text")).select(
            "review_id", "stars", "text"
        )
        return deduplicate_wide_stream(reviews_with_text, "review_id")

    def store(self, batch: DataFrame, label: str) -> None:
        self.predictions.add(self.model.score(batch).drop("text"), label)

    def result(self) -> DataFrame:
        return self.predictions.read()


BY_NAME = {
    "stream_dump_ingest": DumpIngest,
    "stream_monthly_activity": MonthlyReviews,
    "stream_gender_counts_daily": DailyGenderCounts,
    "stream_cohort_activity": CohortActivity,
    "stream_labelled_corpus": GrowingCorpus,
    "stream_word_cloud": TipCloud,
    "stream_score_reviews": ReviewScores,
}
