"""Jobs that run each corpus operator on the full `documents` or `pages` table of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.byte_pairs import BytePairEncoder
from plaudit.llm.exact_dedup import find_exact_duplicate_groups
from plaudit.llm.html_text import extract_text
from plaudit.llm.jaccard_join import JoinSettings, PrefixIndex
from plaudit.llm.language_id import fit_language_identifier
from plaudit.llm.language_model import fit_language_model
from plaudit.llm.mixing import cyclic_weights, build_mix_report
from plaudit.llm.packing import chunk_documents, pack_chunks
from plaudit.llm.quality_classifier import extract_features, fit_quality_model
from plaudit.llm.quality_rules import evaluate_rules
from plaudit.llm.warc import build_page_index, read_archives, write_archives
from plaudit.runtime.scratch import new_scratch_path
from plaudit.runtime.sizing import repartition_if_small
from plaudit.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS, END_ID = 1024, 2


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def held_out(num_folds: int, fold: int) -> Column:
    """Check whether a document is in the holdout fold, based on the CRC-32 of its id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 75% of labels used to train the quality classifier."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out(4, 2))


def tokenise_documents(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence, with each chunk's token `ids` and their checksum."""
    chunks = chunk_documents(docs, BytePairEncoder.from_file(), SEQUENCE_TOKENS, END_ID)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a log-bilinear model trained on 80% of the documents."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 1)
    scores = fit_language_model(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a string-kernel classifier, holding out 20% of the labels."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    predictions = fit_language_identifier(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page, preserving paragraph, list and table layout."""
    return extract_text(_read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contribution to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = _read_table(spark, data_dir, "documents")
    return build_mix_report(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `output_dir` (default: scratch space), then read them back and index them."""
    archives = write_archives(
        _read_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "archives"),
    )
    return build_page_index(read_archives(archives))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word, symbol and repetition counts and flag outliers for its language and source."""
    return evaluate_rules(_read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    index = PrefixIndex.of(
        _read_table(spark, data_dir, "documents"), JoinSettings(width=4, threshold=0.85)
    )
    return index.components().drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on 75% of the labels."""
    features = extract_features(_read_table(spark, data_dir, "documents"))
    scored = fit_quality_model(
        features, load_training_labels(spark, data_dir)
    ).score_described(features)
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", "predicted"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and identify the one to keep in each group."""
    return find_exact_duplicate_groups(_read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 1024-token sequences, using linear grouping to keep the sequence count low."""
    return pack_chunks(
        tokenise_documents(_read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )
