"""Phrase detection: find adjacent words that co-occur far more often than expected by chance.

The score follows Mikolov et al., "Distributed Representations of Words and Phrases and their
Compositionality" (2013), scaled by the number of distinct words and pairs.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.functions.text import adjacent_pairs, tokens
from plaudit.operators.counting import count_words
from plaudit.operators.joins import sample_for_skew, join_dimensions
from plaudit.operators.lexicon import WordUses
from plaudit.runtime.batches import slice_batch
from plaudit.runtime.scratch import materialise

MIN_COUNT = 5
THRESHOLD = 10
PHRASE_DELIMITER = "_"
BROADCAST_PHRASES = 2_000_000


def score_pairs(
    pairs: DataFrame,
    words: DataFrame,
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the word pairs whose `score` is above the threshold.

    `pairs` holds (first_word, second_word, pair_count), with a null second word at the end of a text; it
    is read several times. Every column of `words` (word, count, ...) is added for both words of the pair,
    with the prefixes `first_` and `second_`.
    """
    vocabulary_size = pairs.agg(
        F.count_distinct("first_word") + F.count("second_word")
    ).first()[0]
    frequent_pairs = pairs.filter(
        F.isnotnull("second_word") & (F.col("pair_count") > min_count)
    )
    first, second = (
        words.toDF(*(f"{prefix}_{column}" for column in words.columns))
        for prefix in ("first", "second")
    )
    with_counts = join_dimensions(
        frequent_pairs.select("first_word", "second_word", "pair_count"),
        first_word=first,
        second_word=second,
    )

    # Use decimals: products of counts overflow 64 bits on a large corpus, and doubles lose precision at the threshold.
    numerator = (F.col("pair_count") - min_count).cast(
        "decimal(16, 0)"
    ) * vocabulary_size
    denominator = F.col("first_count").cast("decimal(16, 0)") * F.col(
        "second_count"
    ).cast("decimal(16, 0)")
    phrases = with_counts.filter(
        numerator > denominator * F.lit(Decimal(str(threshold)))
    )
    return phrases.withColumn(
        "score", numerator.cast("double") / denominator.cast("double")
    )


def find_phrases(
    documents: DataFrame,
    text: str = "review",
    min_count: int = MIN_COUNT,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Detect phrases in normalised texts. Word counts are derived from pair counts, so the texts are read once."""
    counts = documents.select(text).mapInArrow(
        _count_pairs, "first_word string, second_word string, uses bigint"
    )
    pairs = materialise(
        counts.groupBy("first_word", "second_word").agg(
            F.sum("uses").alias("pair_count")
        ),
        "pairs",
    )
    words = pairs.groupBy(F.col("first_word").alias("word")).agg(
        F.sum("pair_count").alias("count")
    )
    phrases = materialise(score_pairs(pairs, words, min_count, threshold), "phrases")
    return phrases.select(
        "first_word",
        "second_word",
        "pair_count",
        "first_count",
        "second_count",
        "score",
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial bigram counts for each batch slice. The last word of a text is paired with null."""
    for batch in batches:
        for tokenised in map(WordUses.of, slice_batch(batch[0])):
            end_code = len(tokenised.words)
            next_codes = np.where(
                np.diff(tokenised.texts, append=-1) == 0,
                np.roll(tokenised.codes, -1),
                end_code,
            )
            pairs, counts = np.unique(
                tokenised.codes * (end_code + 1) + next_codes, return_counts=True
            )
            first, second = np.divmod(pairs, end_code + 1)
            words = tokenised.words.take(first), tokenised.words.take(
                pa.array(second, mask=second == end_code)
            )
            yield pa.record_batch(
                [*words, counts], ["first_word", "second_word", "uses"]
            )


def merge_phrases(
    documents: DataFrame,
    phrases: DataFrame,
    text: str = "review",
    key: str = "review_id",
) -> DataFrame:
    """Return (key, merged, merges), with each text's phrases rewritten as `a_b`, left to right without overlaps.

    Up to `BROADCAST_PHRASES` phrases are broadcast to avoid shuffling the texts. Larger sets are joined.
    """
    if phrases.count() <= BROADCAST_PHRASES:
        merged = documents.select(key, text).withColumn(
            "_merged", _merge_by_broadcast(phrases, text)
        )
    else:
        merged = _merge_by_join(documents, phrases, text, key)
    with_space_count = merged.select(
        key,
        _count_character(" ", text).alias("spaces"),
        F.col("_merged").alias("merged"),
    )
    return with_space_count.select(
        key,
        "merged",
        (F.col("spaces") - _count_character(" ", "merged")).alias("merges"),
    )


def _merge_by_broadcast(phrases: DataFrame, text: str) -> Column:
    word_cols = phrases.select("first_word", "second_word").dropna().toArrow().columns
    encoded = pa.concat_arrays(
        [column.combine_chunks() for column in word_cols]
    ).dictionary_encode()
    first, second = np.split(np.asarray(encoded.indices, np.int64), 2)
    broadcast_phrases = phrases.sparkSession.sparkContext.broadcast(
        (encoded.dictionary, np.sort(first << 32 | second))
    )

    @F.arrow_udf("string")
    def merge_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _merge_texts(chunk, *broadcast_phrases.value)
                for chunk in slice_batch(texts)
            ]
        )

    return merge_batch(text)


def _merge_texts(texts: pa.Array, words: pa.Array, phrase_keys: np.ndarray) -> pa.Array:
    """Merge phrases in `texts`. `phrase_keys` must be sorted; each key packs a phrase's two indices into `words`."""
    tokenised = WordUses.of(texts)
    if len(tokenised.codes) < 2 or not len(phrase_keys):
        return texts
    word_indices = np.asarray(
        pc.index_in(tokenised.words, words).fill_null(len(words)), np.int64
    )[tokenised.codes]
    pairs = pa.array(word_indices[:-1] << 32 | word_indices[1:]).dictionary_encode()
    in_same_text = tokenised.texts[:-1] == tokenised.texts[1:]
    distinct_pairs = pairs.dictionary.to_numpy()
    is_phrase = (
        phrase_keys.take(np.searchsorted(phrase_keys, distinct_pairs), mode="clip")
        == distinct_pairs
    )
    starts = np.flatnonzero(is_phrase[pairs.indices.to_numpy()] & in_same_text)
    # In a chain of overlapping phrases, every other one is merged.
    chain_starts = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
    )
    starts = starts[(starts - chain_starts) % 2 == 0]

    flat_tokens = tokenised.words.take(tokenised.codes).cast(pa.string())
    offsets = np.searchsorted(tokenised.texts, range(tokenised.count + 1))
    _, offsets_buffer, data_buffer = pc.binary_join(
        pa.ListArray.from_arrays(offsets, flat_tokens), " "
    ).buffers()
    text_bytes = np.frombuffer(data_buffer, np.uint8).copy()
    text_bytes[
        np.cumsum(pc.binary_length(flat_tokens).to_numpy()[:-1] + in_same_text)[starts]
        - 1
    ] = ord(PHRASE_DELIMITER)
    merged = pa.StringArray.from_buffers(
        tokenised.count, offsets_buffer, pa.py_buffer(text_bytes)
    )
    return pc.if_else(
        np.bincount(tokenised.texts[starts], minlength=tokenised.count) > 0,
        merged,
        texts,
    )


def _merge_by_join(
    documents: DataFrame, phrases: DataFrame, text: str, key: str
) -> DataFrame:
    """Merge phrases using a join. Only phrase start positions are regrouped by document, not every word."""
    phrase = F.concat("first_word", F.lit(" "), "second_word").alias("phrase")

    def explode_pairs(df: DataFrame) -> DataFrame:
        exploded = df.select(key, tokens(text).alias("words")).select(
            key, F.posexplode(adjacent_pairs("words"))
        )
        return exploded.select(key, "pos", "col.*").select(key, "pos", phrase)

    matches = join_dimensions(
        explode_pairs(documents),
        "left_semi",
        explode_pairs(sample_for_skew(documents)),
        phrase=phrases.select(phrase),
    )
    starts = matches.groupBy(key).agg(
        F.sort_array(F.collect_list("pos")).alias("starts")
    )
    merged = F.when(F.isnull("starts"), F.col(text)).otherwise(
        _merge_at_positions("words", "starts")
    )
    return (
        documents.select(key, text)
        .join(starts, key, "left")
        .withColumn("words", with_pushdown_barrier(tokens(text)))
        .withColumn("_merged", merged)
    )


def _merge_at_positions(words: str, starts: str) -> Column:
    """Concatenate words into text, merging the word at each of the sorted `starts` with the next word.

    Candidate merges are first marked with tabs. A single left-to-right pass then applies each merge whose
    first word is not already merged, which keeps the work linear in the length of the text.
    """

    def build_segment(end: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get(starts, index - 1), F.lit(-1))
        return F.array_join(F.slice(words, previous_end + 2, end - previous_end), " ")

    segments = F.transform(F.array_append(starts, F.size(words) - 1), build_segment)
    return F.rtrim(
        F.regexp_replace(
            F.array_join(segments, "\t"), r"\t([^\t ]+)[\t ]?", f"{PHRASE_DELIMITER}$1 "
        )
    )


def _count_character(character: str, text: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def rewrite_with_phrases(
    documents: DataFrame, passes: int, text: str = "review", key: str = "review_id"
) -> DataFrame:
    """Return (key, text) after finding and merging phrases up to `passes` times. Each pass can double phrase length."""
    current = documents.select(key, text)
    for _ in range(passes):
        current = materialise(current, "texts")
        phrases = find_phrases(current, text)
        if phrases.isEmpty():
            break
        current = merge_phrases(current, phrases, text, key).select(
            key, F.col("merged").alias(text)
        )
    return current


def count_phrases(documents: DataFrame, text: str = "review") -> DataFrame:
    """Return (phrase, word_count, occurrences) for the merged tokens in rewritten texts."""
    counts = (
        count_words(documents, text)
        .withColumnRenamed("word", "phrase")
        .filter(F.col("phrase").contains(PHRASE_DELIMITER))
    )
    return counts.select(
        "phrase",
        (_count_character(PHRASE_DELIMITER, "phrase") + 1).alias("word_count"),
        "occurrences",
    )
