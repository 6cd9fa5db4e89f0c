"""Jobs that sample, split and encode the labelled corpus."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.dataset import open_tables
from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.functions.text import normalise, tokens
from plaudit.operators import sampling, training_sets
from plaudit.operators.encoding import encode, rank_words
from plaudit.operators.sampling import TEST, TRAIN, VALIDATION
from plaudit.operators.training_sets import TrainingSet, split_examples
from plaudit.runtime.scratch import materialise
from plaudit.runtime.sizing import repartition_if_small
from plaudit.sources.tables import read_table

# Target row counts per split, for a full run and for a quick demo.
PRESETS = {
    "default": {TRAIN: 100_000, VALIDATION: 20_000, TEST: 10_000},
    "demo": {TRAIN: 1_000, VALIDATION: 200, TEST: 100},
}


def proportional_sample(
    spark: SparkSession, data_dir: str, targets: Sequence[int] = (130_000, 1_300)
) -> DataFrame:
    """Sample the corpus to approximately each target size, using the same fraction for all five star classes."""
    labels_df = _materialise_labels(spark, data_dir)
    return _union_with_key(
        "target",
        "bigint",
        {target: sampling.proportional_sample(labels_df, target) for target in targets},
    )


def balanced_sample(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (26_000, 260)
) -> DataFrame:
    """Sample the same number of corpus rows from each star class, once per sample size."""
    labels_df = _materialise_labels(spark, data_dir)
    return _union_with_key(
        "per_class",
        "bigint",
        {size: sampling.balanced_sample(labels_df, size) for size in sizes},
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus 72/20/8 into training, validation and test sets, stratified by star class."""
    return sampling.stratified_split(
        _materialise_labels(spark, data_dir).drop("gender")
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every word in the rated corpus by frequency and assign it an id."""
    return rank_words(open_tables(spark, data_dir).corpus_word_counts())


def encode_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode tips with the review vocabulary and count their out-of-vocabulary words."""
    tips_df = repartition_if_small(read_table(spark, data_dir, "tips")).filter(
        F.isnotnull("text")
    )
    tips_df = tips_df.withColumn("words", with_pushdown_barrier(normalise("text")))
    oov_count = F.size(tokens("words")) - F.size("ids")
    encoded_df = encode(tips_df, vocabulary(spark, data_dir), "words")
    return encoded_df.select(
        "user_id", "business_id", "text", "ids", oov_count.alias("dropped_words")
    )


def training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the full corpus as padded id sequences and one-hot labels in three splits.

    The vocabulary is registered as the temp view `training_vocabulary`, and saved with the rows to `output` if set.
    """
    examples = split_examples(open_tables(spark, data_dir).stored_corpus())
    return _export_encoded(training_sets.training_set(examples), output)


def sampled_training_set(
    spark: SparkSession,
    data_dir: str,
    presets: Mapping[str, Mapping[str, int]] = PRESETS,
    output: str | None = None,
) -> DataFrame:
    """Build a training set for each size preset: sample, split, fit a vocabulary, encode and cap each split.

    The vocabularies are registered as the temp view `training_vocabulary`, and saved with the rows to `output` if set.
    """
    corpus_df = open_tables(spark, data_dir).stored_corpus()
    datasets = {
        name: training_sets.training_set(split_examples(corpus_df, sizes))
        for name, sizes in presets.items()
    }
    examples_df = _union_with_key(
        "preset", "string", {name: dataset.rows for name, dataset in datasets.items()}
    )
    vocab_df = _union_with_key(
        "preset",
        "string",
        {name: dataset.vocabulary for name, dataset in datasets.items()},
    )
    return _export_encoded(TrainingSet(examples_df, vocab_df), output)


def _export_encoded(dataset: TrainingSet, output: str | None) -> DataFrame:
    result = dataset.stored_in(output) if output else dataset
    result.vocabulary.createOrReplaceTempView("training_vocabulary")
    return result.rows


def _materialise_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(open_tables(spark, data_dir).corpus_labels(), "labels")


def _union_with_key(
    key_col: str, sql_type: str, dfs_by_key: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's key as the first column."""
    keyed_dfs = (
        df.select(F.lit(key).cast(sql_type).alias(key_col), "*")
        for key, df in dfs_by_key.items()
    )
    return reduce(DataFrame.unionByName, keyed_dfs)
