"""Order-preserving word lookups for normalised texts. Words missing from the lookup table are skipped.

A table of bounded size can be broadcast and searched with Arrow inside each task, which avoids a shuffle.
A table of any size can be joined.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import digest, tokens
from plaudit.operators.joins import sample_for_skew, join_dimensions


@dataclass(frozen=True)
class WordUses:
    """The dictionary-encoded tokens of `count` texts, in order.

    For each token, `codes` holds its index in the distinct `words` and `texts` holds the index of its text.
    """

    words: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "WordUses":
        token_lists = pc.split_pattern(texts.fill_null(""), " ")
        is_word = pc.not_equal(token_lists.values, "")
        encoded = token_lists.values.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word)
        return cls(
            encoded.dictionary,
            np.asarray(encoded.indices, np.int64),
            np.asarray(text_indices, np.int64),
            len(texts),
        )

    def distinct(self) -> "WordUses":
        """Deduplicate words within each text, keeping the first occurrence."""
        first_indices = np.sort(
            np.unique(self.texts * len(self.words) + self.codes, return_index=True)[1]
        )
        return replace(
            self, codes=self.codes[first_indices], texts=self.texts[first_indices]
        )

    def by_text(self, word_mask: np.ndarray) -> pa.ListArray:
        """Group codes by text, keeping only the `words` selected by `word_mask`."""
        token_mask = word_mask[self.codes]
        offsets = np.searchsorted(self.texts[token_mask], np.arange(self.count + 1))
        return pa.ListArray.from_arrays(offsets, self.codes[token_mask])


def lookup_word_indices(texts: pa.Array, words: pa.Array) -> pa.ListArray:
    """Return the indices in `words` of each text's tokens. A null text yields an empty list."""
    token_lists = pc.split_pattern(texts.fill_null(""), " ")
    indices = pc.index_in(token_lists.values, value_set=words)
    cumulative_matches = np.concatenate([[0], np.cumsum(indices.is_valid())])
    return pa.ListArray.from_arrays(
        cumulative_matches[token_lists.offsets], indices.drop_null()
    )


def join_words(
    documents: DataFrame, text: str, lookup_table: DataFrame, value: str, output: str
) -> DataFrame:
    """Add an array of each word's `value` from a table keyed by `word`. Duplicate texts are looked up once."""
    keyed = documents.withColumn("_digest", digest(text))
    distinct_texts = keyed.select("_digest", text).dropDuplicates(["_digest"])
    exploded_tokens = distinct_texts.select(
        "_digest", F.posexplode(tokens(text)).alias("pos", "word")
    )
    sampled_tokens = sample_for_skew(documents).select(
        F.explode(tokens(text)).alias("word")
    )
    ordered_values = (
        join_dimensions(
            exploded_tokens,
            key_source=sampled_tokens,
            word=lookup_table.select("word", value),
        )
        .groupBy("_digest")
        .agg(F.sort_array(F.collect_list(F.struct("pos", value)))[value].alias(output))
    )
    joined = join_dimensions(keyed, "left", _digest=ordered_values)
    return joined.select(
        *documents.columns, F.coalesce(output, F.array()).alias(output)
    )
