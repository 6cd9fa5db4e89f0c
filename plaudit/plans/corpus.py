"""Jobs that build the labelled corpus and report on the reviews it excludes."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import HOME_COUNTRY, open_tables
from plaudit.operators import corpus
from plaudit.runtime.scratch import new_scratch_path
from plaudit.sources.stored import StoredTable
from plaudit.sources.tables import read_table


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus of deduplicated, normalised USA reviews, labelled with author gender and star rating."""
    return open_tables(spark, data_dir).labelled_corpus()


def labelled_corpus_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus for all countries, partitioned by country, overwriting any existing corpus."""
    corpus_df = open_tables(spark, data_dir).labelled_corpus(country=None)
    table = StoredTable(spark, output or new_scratch_path(spark, "corpora"))
    table.replace(corpus_df, partition_by=["country"])
    return table.read().select(corpus_df.columns)


def dedup_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by exact text and report duplicate counts for each text."""
    return corpus.count_text_duplicates(read_table(spark, data_dir, "reviews"))


def corpus_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews remaining after each step of building the labelled corpus."""
    dataset = open_tables(spark, data_dir)
    places = dataset.places(HOME_COUNTRY)
    return corpus.corpus_funnel(
        dataset.raw("reviews"), dataset.users, places, f"in_{HOME_COUNTRY.lower()}"
    )
