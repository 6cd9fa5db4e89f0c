"""Word- and byte-level text utilities for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaudit.runtime.batches import SLICE_BYTES, slice_batch

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes, unless already configured, and return `df` unchanged.

    Spark's default suits small rows. With full documents, a batch reaches tens of megabytes and several copies of it
    are held off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 7 // 8)
    return df


def add_computed_columns(
    df: DataFrame, input_col: str, compute: Callable[[pa.Array], list], output_ddl: str
) -> DataFrame:
    """Add the columns declared in `output_ddl` by applying `compute` to size-limited slices of `input_col`.

    Existing columns with the same names are replaced. All others pass through without leaving the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    names = schema.names

    def compute_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(compute(chunk), names)
                for chunk in slice_batch(values)
            ]
        )

    # Mark the UDF nondeterministic so that a downstream filter on a new column does not evaluate it again.
    compute_udf = F.arrow_udf(compute_in_slices, schema).asNondeterministic()
    temp_col = "_" * (1 + max(map(len, df.columns)))
    fields = {name: F.col(temp_col)[name] for name in names}
    return (
        limit_arrow_batch_size(df)
        .withColumn(temp_col, compute_udf(input_col))
        .withColumns(fields)
        .drop(temp_col)
    )


class TokenisedTexts(NamedTuple):
    """The concatenated words of a batch of texts, dictionary-encoded as `ids` into the vocabulary `distinct`."""

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Lowercase ASCII letters and split each text on whitespace. A null text yields no words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    counts = run_sums(is_word, word_lists.value_lengths().to_numpy())
    return TokenisedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the run that each item belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(counts), np.float64 if values.dtype.kind == "f" else np.int64)
    sums[counts > 0] = np.add.reduceat(
        values, run_offsets(counts)[:-1][counts > 0], dtype=sums.dtype
    )
    return sums


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the byte length of each. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def to_binary(items: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Pack each run of items into one binary value, which is much cheaper for Spark to transfer than an array."""
    item_bytes = items.itemsize * int(np.prod(items.shape[1:]))
    offsets = pa.array(run_offsets(counts) * item_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(items.tobytes())]
    )
