"""A review platform's tables, enriched and ready for analysis."""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.ratings import is_valid_rating
from plaudit.operators import activity, cohorts, corpus, counting, enrich, terms
from plaudit.runtime import files
from plaudit.runtime.scratch import materialise
from plaudit.runtime.sizing import repartition_if_small
from plaudit.sources import dump
from plaudit.sources.countries import default_country_states
from plaudit.sources.dump import Dialect
from plaudit.sources.names import read_name_files
from plaudit.sources.tables import lines_path, read_table, table_path

SOURCES = ("reviews", "tips")
PERIODS = {"day": "day", "month": "month_end"}
HOME_COUNTRY = "USA"
MAX_STOP_WORDS = 50_000
# Maps each temp view name to the Dataset attribute it exposes.
VIEWS = {
    "users": "users",
    "known_gender_users": "known_gender_users",
    "reviews": "reviews",
    "tips": "tips",
    "business": "businesses",
}

log = logging.getLogger(__name__)


class Dataset:
    """Lazily loaded enriched tables and the main analyses over them.

    `raw` loads an input table by name: `reviews`, `tips`, `users`, `businesses`, `births`, `country_states`,
    `stop_words` or `dump_lines`. Dumps also provide `line_counts`, grouped by kind and status.
    Use `open_tables` or `open_dump` instead of calling the constructor directly.
    """

    def __init__(self, spark: SparkSession, raw: Callable[[str], DataFrame]):
        self.spark = spark
        self.raw = raw

    def replacing(self, **tables: DataFrame) -> "Dataset":
        """Return a copy of this dataset with the given raw tables overridden."""
        return Dataset(
            self.spark, lambda name: tables[name] if name in tables else self.raw(name)
        )

    def for_text_work(self) -> "Dataset":
        """Return a copy of this dataset with small review and tip tables repartitioned across all cores."""
        return Dataset(
            self.spark,
            lambda name: (
                repartition_if_small(self.raw(name))
                if name in SOURCES
                else self.raw(name)
            ),
        )

    @cached_property
    def name_dictionary(self) -> DataFrame:
        return enrich.name_dictionary(self.raw("births"))

    @cached_property
    def users(self) -> DataFrame:
        return enrich.enrich_users(self.raw("users"), self.name_dictionary)

    @cached_property
    def known_gender_users(self) -> DataFrame:
        return enrich.filter_known_gender(self.users)

    @cached_property
    def reviews(self) -> DataFrame:
        return enrich.enrich_posts(self.raw("reviews"))

    @cached_property
    def tips(self) -> DataFrame:
        return enrich.enrich_posts(self.raw("tips"))

    @cached_property
    def businesses(self) -> DataFrame:
        return enrich.enrich_businesses(
            self.raw("businesses"), self.raw("country_states")
        )

    @cached_property
    def stop_words(self) -> list[str]:
        words = [row.word for row in self.raw("stop_words").take(MAX_STOP_WORDS + 1)]
        if len(words) > MAX_STOP_WORDS:
            raise ValueError(
                f"a list of stop words may have at most {MAX_STOP_WORDS} entries"
            )
        return words

    @property
    def authors(self) -> DataFrame:
        """Return (user_id, gender) for users with a known gender."""
        return self.known_gender_users.select("user_id", "gender")

    def places(self, country: str | None = None) -> DataFrame:
        """Return (business_id, country) for businesses in `country`, or in any known country if None."""
        country_filter = (
            F.isnotnull("country") if country is None else F.col("country") == country
        )
        return self.businesses.filter(country_filter).select("business_id", "country")

    def posts(self, source: str | None = None) -> DataFrame:
        """Return enriched `reviews` or `tips`, or their union if `source` is None, with a `source` column."""
        if source not in (None, *SOURCES):
            raise ValueError(f"source must be one of {SOURCES}, not {source!r}")
        return enrich.union_posts(
            **{name: getattr(self, name) for name in SOURCES if source in (None, name)}
        )

    def publish(self, *views: str) -> None:
        """Register the given `VIEWS` (all by default) as temp views in this session."""
        for view in views or VIEWS:
            getattr(self, VIEWS[view]).createOrReplaceTempView(view)

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run a SQL statement against this dataset's views. Named parameters use the `:name` syntax."""
        self.publish()
        return self.spark.sql(statement, args=parameters)

    def monthly_activity(self, source: str | None = None) -> DataFrame:
        """Return monthly post counts, ordered by source and month."""
        return activity.monthly_counts(self.posts(source)).orderBy(
            "source", "month_end"
        )

    def cohort_activity(
        self,
        country: str | None = None,
        source: str | None = None,
        by_gender: bool = False,
    ) -> DataFrame:
        """Return monthly shares of a country cohort's posts across all locations, ordered by date."""
        if (
            country is not None
            and self.raw("country_states").filter(F.col("country") == country).isEmpty()
        ):
            raise ValueError(f"no state belongs to the country {country!r}")
        series = cohorts.cohort_activity(
            self.posts(source),
            self.places(country),
            self.authors if by_gender else None,
        )
        return series.orderBy(series.drop("posts", "share").columns)

    def gender_counts(self, source: str | None = None, per: str = "day") -> DataFrame:
        """Count posts by gender per `day` or `month`, ordered by date, keeping only periods with both genders.

        If `source` is `users`, count sign-ups instead, always by month.
        """
        if per not in PERIODS:
            raise ValueError(f"per must be one of {tuple(PERIODS)}, not {per!r}")
        if source == "users":
            counts = activity.count_signups_by_gender(self.users)
        else:
            counts = activity.count_posts_by_gender(
                self.posts(source), self.authors, PERIODS[per]
            )
        return activity.filter_periods_with_both_genders(counts).orderBy(
            counts.drop("male_count", "female_count").columns
        )

    def labelled_corpus(self, country: str | None = HOME_COUNTRY) -> DataFrame:
        """Return (review_id, review, gender, stars) for `country`, or for all with a `country` column if None."""
        corpus_df = corpus.labelled_corpus(
            self.raw("reviews"), self.authors, self.places(country)
        )
        return corpus_df if country is None else corpus_df.drop("country")

    def corpus_labels(self, country: str = HOME_COUNTRY) -> DataFrame:
        """Return `labelled_corpus` without the review text, which is much cheaper to compute."""
        return corpus.corpus_labels(
            self.raw("reviews"), self.authors, self.places(country)
        ).drop("country")

    def corpus_word_counts(self, country: str = HOME_COUNTRY) -> DataFrame:
        """Return (word, occurrences) for `labelled_corpus` rows with a valid rating, without normalising every text."""
        reviews = corpus.deduplicate_eligible_reviews(
            self.raw("reviews"), self.authors, self.places(country)
        )
        return counting.count_raw_words(reviews.filter(is_valid_rating()))

    def stored_corpus(self, country: str = HOME_COUNTRY) -> DataFrame:
        """Materialise `labelled_corpus` in scratch space for jobs that read it multiple times."""
        return materialise(self.labelled_corpus(country), "corpus")

    def word_cloud(
        self, df: DataFrame, text_col: str = "text", by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Compute the word cloud for a text column of any DataFrame, using this dataset's stop words."""
        return terms.word_cloud(df, text_col, self.stop_words, by)


def _default_stop_words(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.lit(StopWordsRemover.loadDefaultStopWords("english"))).alias("word")
    )


DEFAULT_TABLES = {
    "country_states": default_country_states,
    "stop_words": _default_stop_words,
}


def open_tables(spark: SparkSession, data_dir: str) -> Dataset:
    """Open a dataset from a directory of Parquet tables. `country_states` and `stop_words` are optional."""

    def load_table(name: str) -> DataFrame:
        if name == "births":
            return read_name_files(spark, lines_path(spark, data_dir, "name_lines"))
        if name == "dump_lines":
            return dump.read_dump(spark, lines_path(spark, data_dir, name))
        if name in DEFAULT_TABLES and not files.glob_paths(
            spark, table_path(data_dir, name)
        ):
            return DEFAULT_TABLES[name](spark)
        return read_table(spark, data_dir, name)

    return Dataset(spark, load_table)


def open_dump(
    spark: SparkSession, data_dir: str, names_dir: str, dialect: Dialect = Dialect()
) -> Dataset:
    """Open a dataset from four JSON Lines files and a directory of name files, and register all temp views.

    The JSON is parsed once, eagerly, and valid records are materialised in scratch space for later queries.
    A missing file raises an error, and rejected line counts are logged. Either directory may also be a Parquet table
    of raw lines.
    """
    births = read_name_files(spark, names_dir)
    validated = dump.validate(
        repartition_if_small(
            dump.read_dump(spark, data_dir, numbered=False, whole=True)
        ),
        dialect,
    )
    staged = materialise(validated.drop("line"), "dump", ["kind"])
    tables = {
        name: dump.records(staged, kind, *dialect.extra_columns(kind))
        for kind, name in dump.TABLE_NAMES.items()
    }
    tables |= {"births": births, "line_counts": dump.line_counts(staged)}
    for kind, status, count in (
        tables["line_counts"].filter(F.col("status") != dump.OK).collect()
    ):
        log.warning("%s: %d lines left out as %s", kind, count, status)

    def load_table(name: str) -> DataFrame:
        if name == "dump_lines":
            return dump.read_dump(spark, data_dir)
        return DEFAULT_TABLES[name](spark) if name in DEFAULT_TABLES else tables[name]

    dataset = Dataset(spark, load_table)
    dataset.publish()
    return dataset
