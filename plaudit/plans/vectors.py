"""Jobs that load, train, pool, search and export word vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.dataset import open_tables
from plaudit.learning import skipgram
from plaudit.learning.skipgram import SkipGram
from plaudit.operators import encoding, neighbours, pooling
from plaudit.operators.phrases import PHRASE_DELIMITER
from plaudit.plans import phrases, training_data
from plaudit.runtime.scratch import materialise, new_scratch_path
from plaudit.sources import vectors as vector_files
from plaudit.sources.tables import lines_path
from plaudit.sources.vectors import DIMENSIONS


def load_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a text file of pretrained vectors into a table with one vector per word."""
    return vector_files.read_word_vectors(
        spark, lines_path(spark, data_dir, "vector_lines")
    )


def embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise each vocabulary id's embedding with its pretrained vector, falling back to small random values."""
    vectors_df = load_word_vectors(spark, data_dir)
    return encoding.build_embedding_table(
        training_data.vocabulary(spark, data_dir), vectors_df, DIMENSIONS
    )


def embedding_coverage(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (100, 1_000, 10_000, 100_000),
) -> DataFrame:
    """Compute corpus coverage for each vocabulary size cap, and how much of the covered part has pretrained vectors."""
    vectors_df = load_word_vectors(spark, data_dir)
    return encoding.compute_vocabulary_coverage(
        training_data.vocabulary(spark, data_dir), vectors_df, caps
    )


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mean and max pooling to the pretrained word vectors of each corpus review."""
    corpus_df = (
        open_tables(spark, data_dir).labelled_corpus().select("review_id", "review")
    )
    return pooling.add_document_vectors(
        corpus_df, load_word_vectors(spark, data_dir), DIMENSIONS
    ).drop("review")


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slide a five-word window over each review's vectors and max-pool the results per dimension."""
    corpus_df = (
        open_tables(spark, data_dir).labelled_corpus().select("review_id", "review")
    )
    return pooling.add_window_features(
        corpus_df, load_word_vectors(spark, data_dir), DIMENSIONS
    ).drop("review")


def train_word_vectors(
    spark: SparkSession, data_dir: str, settings: SkipGram = SkipGram()
) -> DataFrame:
    """Train skip-gram word vectors on the labelled corpus."""
    return skipgram.train_word_vectors(
        open_tables(spark, data_dir).stored_corpus(), settings=settings
    )


def train_phrase_vectors(
    spark: SparkSession, data_dir: str, settings: SkipGram = SkipGram()
) -> DataFrame:
    """Merge bigram phrases in the corpus, then train word and phrase vectors jointly."""
    merged_df = materialise(
        phrases.merge_phrases(spark, data_dir).select("merged"), "texts"
    )
    return skipgram.train_word_vectors(merged_df, "merged", settings).select(
        F.col("word").alias("token"),
        F.col("word").contains(PHRASE_DELIMITER).alias("is_phrase"),
        "occurrences",
        "vector",
    )


def export_word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the vectors and counts of the corpus words as text files, then read the export back and return it."""
    output_dir = output or new_scratch_path(spark, "export")
    vector_files.export_word_vectors(
        materialise(_corpus_vectors(spark, data_dir), "vectors"), output_dir
    )
    return vector_files.read_export(spark, output_dir)


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each corpus word by cosine similarity."""
    return neighbours.find_nearest_words(_corpus_vectors(spark, data_dir))


def approx_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each corpus word, avoiding an all-pairs comparison."""
    return neighbours.find_approximate_nearest_words(_corpus_vectors(spark, data_dir))


def learned_similar_words(
    spark: SparkSession, data_dir: str, settings: SkipGram = SkipGram()
) -> DataFrame:
    """Train vectors on the corpus and list each word's ten approximate nearest neighbours for inspection."""
    return neighbours.find_approximate_nearest_words(
        train_word_vectors(spark, data_dir, settings)
    )


def _corpus_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (word, occurrences, vector) for the words in the rated corpus that have a pretrained vector."""
    word_counts_df = open_tables(spark, data_dir).corpus_word_counts()
    return word_counts_df.join(
        load_word_vectors(spark, data_dir).drop("line_id"), "word"
    )
