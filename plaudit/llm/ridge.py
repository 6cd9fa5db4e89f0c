"""Distributed least squares: each task computes a partial sum of the normal equations."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from plaudit.runtime.batches import from_matrix, slice_batch, to_matrix


def sum_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `batch_fn` to each batch of rows and sum the resulting arrays, which must have the given `shape`.

    Spark aggregates the per-partition sums row by row, so the driver collects one array regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            batch_fn(sub_batch) for batch in batches for sub_batch in slice_batch(batch)
        )
        if isinstance(partial_sum, np.ndarray):
            rows = partial_sum.reshape(-1, shape[-1])
            yield pa.record_batch(
                {"line": np.arange(len(rows)), "values": from_matrix(rows)}
            )

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("values"))).alias(
        "values"
    )
    rows = (
        df.mapInArrow(sum_partition, "line bigint, values array<double>")
        .groupBy("line")
        .agg(vector_sum)
        .toArrow()
    )
    return (
        to_matrix(rows.sort_by("line")["values"]).reshape(shape)
        if rows.num_rows
        else np.zeros(shape)
    )
