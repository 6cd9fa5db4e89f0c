"""Conversions between DataFrames, Arrow batches and NumPy, mostly for code that runs on executors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

ListArrayLike = pa.ListArray | pa.ChunkedArray
SLICE_BYTES = 4 * 2**20


def slice_batch(
    batch: pa.RecordBatch | pa.Array, size_divisor: int = 1
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split a batch into slices of about `SLICE_BYTES / size_divisor` bytes.

    This limits peak memory for operations that allocate many times the size of their input.
    """
    rows_per_slice = max(
        1, math.ceil(len(batch) * SLICE_BYTES / max(1, size_divisor * batch.nbytes))
    )
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def to_sequences(list_array: ListArrayLike) -> list[np.ndarray]:
    """Convert each list to a NumPy array. All arrays are views of the same buffer."""
    end_offsets = np.cumsum(pc.list_value_length(list_array))
    return np.split(np.asarray(pc.list_flatten(list_array)), end_offsets)[:-1]


def to_matrix(list_array: ListArrayLike, width: int | None = None) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. `width` is required only if the input may be empty."""
    return np.asarray(pc.list_flatten(list_array)).reshape(
        len(list_array), -1 if width is None else width
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * width, matrix.ravel())


def arrow_to_dataframe(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a model-sized Arrow table to a DataFrame using a broadcast variable.

    `createDataFrame` would embed every individual value in the query plan.
    """
    broadcast_table = spark.sparkContext.broadcast(table.combine_chunks())

    def lookup_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_table.value.take(batch["id"]).to_batches()

    return spark.range(table.num_rows).mapInArrow(
        lookup_rows, from_arrow_schema(table.schema)
    )
