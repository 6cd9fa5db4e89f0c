"""Vocabularies, word id sequences and embedding tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED, random_vector
from plaudit.operators.counting import count_words
from plaudit.operators.lexicon import join_words, lookup_word_indices
from plaudit.operators.ranking import number_rows
from plaudit.runtime.sizing import shuffle_partitions

MAX_WORDS = 100_000
MAX_LENGTH = 1000
PADDING_ID = 0
RANDOM_BOUND = 0.25
MAX_BROADCAST_WORDS = 2_000_000


def rank_words(counts: DataFrame) -> DataFrame:
    """Build a vocabulary from (word, occurrences), adding a 1-based `word_id` by descending frequency, then word."""
    return number_rows(counts, [F.desc("occurrences"), "word"], "word_id")


def fit_vocabulary(documents: DataFrame, text: str = "review") -> DataFrame:
    """Build a vocabulary from normalised texts, with no size limit or minimum count."""
    return rank_words(count_words(documents, text))


def encode(
    documents: DataFrame,
    vocabulary: DataFrame,
    text: str = "review",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Add `ids`, the word ids of each normalised text, skipping out-of-vocabulary words and ids >= `max_words`."""
    top_words = vocabulary.filter(F.col("word_id") < max_words).select(
        "word", F.col("word_id").cast("int")
    )
    if max_words > MAX_BROADCAST_WORDS:
        return join_words(documents, text, top_words, "word_id", "ids")

    table = top_words.toArrow()
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in table.columns]
    )

    @F.arrow_udf("array<int>")
    def lookup_word_ids(texts: pa.Array) -> pa.Array:
        words, ids = broadcast_vocabulary.value
        indices = lookup_word_indices(texts, words)
        return pa.ListArray.from_arrays(indices.offsets, ids.take(indices.values))

    return documents.withColumn("ids", lookup_word_ids(text))


def build_embedding_table(
    vocabulary: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    max_words: int = MAX_WORDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return (word_id, word, pretrained, vector) for the padding id and all ids <= `max_words`.

    Padding and words without a pretrained vector get small random values to keep them distinguishable.
    """
    spark = vocabulary.sparkSession
    padding = spark.range(PADDING_ID, PADDING_ID + 1, numPartitions=1).toDF("word_id")
    # The vocabulary is sorted, so without a repartition its top words would all be in one task.
    top_words = vocabulary.filter(F.col("word_id") <= max_words).repartition(
        shuffle_partitions(spark), "word"
    )
    words = top_words.join(vectors.select("word", "vector"), "word", "left")
    return words.unionByName(padding, allowMissingColumns=True).select(
        "word_id",
        "word",
        F.isnotnull("vector").alias("pretrained"),
        F.coalesce(
            "vector", random_vector("word", dimensions, RANDOM_BOUND, seed)
        ).alias("vector"),
    )


def compute_vocabulary_coverage(
    vocabulary: DataFrame, vectors: DataFrame, size_limits: Sequence[int]
) -> DataFrame:
    """Return the word count and token coverage per size limit, for all retained words and for those with vectors."""
    words = vocabulary.join(
        vectors.select("word", F.lit(True).alias("pretrained")), "word", "left"
    )

    def compute_share(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("occurrences")).otherwise(0)),
            F.sum("occurrences"),
        )

    def build_metrics(max_words: int) -> Column:
        within_limit = F.col("word_id") < max_words
        is_pretrained = within_limit & F.col("pretrained")
        return F.struct(
            F.lit(max_words).alias("max_words"),
            F.count_if(within_limit).alias("kept_words"),
            F.count_if(is_pretrained).alias("pretrained_words"),
            compute_share(within_limit).alias("kept_share"),
            compute_share(is_pretrained).alias("pretrained_share"),
        )

    return words.agg(F.array(*map(build_metrics, size_limits)).alias("caps")).select(
        F.inline("caps")
    )
