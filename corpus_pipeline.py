"""Convert raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full output of the
previous stage. Every stage except the last returns rows of `docs` with all columns unchanged. Empty input produces
empty output, and null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from plaudit.llm.exact_dedup import drop_exact_duplicates
from plaudit.llm.jaccard_join import drop_near_duplicates
from plaudit.llm.jobs import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    load_training_labels,
    tokenise_documents,
)
from plaudit.llm.mixing import cyclic_weights, mix_sources
from plaudit.llm.packing import assemble_sequences, pack_chunks
from plaudit.llm.quality_classifier import extract_features, fit_quality_model
from plaudit.runtime.scratch import materialise
from plaudit.runtime.sizing import repartition_if_small
from plaudit.session import build_session
from plaudit.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Keep all if there are no labels."""
    docs = repartition_if_small(docs)
    return fit_quality_model(
        extract_features(docs), load_training_labels(spark, sf_dir)
    ).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping one row with the smallest id per group."""
    return drop_exact_duplicates(repartition_if_small(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per connected component.

    Two documents are connected if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to weights 1, 2, 3 by dropping documents or repeating them up to three times with the same id."""
    return mix_sources(repartition_if_small(docs), cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including repeated documents, and pack into sequences of at most 1024 tokens.

    Returns one row per document chunk, with its ids. Use `assemble_sequences` to get one row per sequence.
    """
    return pack_chunks(tokenise_documents(repartition_if_small(docs)), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet table for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
