"""Parameter averaging for model replicas trained in parallel.

Tasks emit the matrix rows they updated and Spark averages each row on the executors after a shuffle, so the driver
collects at most one model's parameters, regardless of the number of tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from plaudit.runtime.batches import from_matrix, to_matrix
from plaudit.runtime.parcels import opened, packed

MATRIX_ROWS = "parameter string, row bigint, weight double, values array<float>"

Weights = dict[str, np.ndarray]


def matrix_to_batch(
    name: str, matrix: np.ndarray, weight: float = 1.0, rows: np.ndarray | None = None
) -> pa.RecordBatch:
    """Convert a named matrix, or only the given `rows`, to a record batch with the `MATRIX_ROWS` schema."""
    rows = np.arange(len(matrix)) if rows is None else rows
    return pa.record_batch(
        {
            "parameter": pa.repeat(name, len(rows)),
            "row": rows.astype(np.int64),
            "weight": pa.repeat(float(weight), len(rows)),
            "values": from_matrix(matrix[rows].astype(np.float32)),
        }
    )


def compute_partial_means(
    replicas: Iterable[pa.Table], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Compute weighted means over the `matrix_to_batch` output of one or more replicas.

    Returns serialised batches bucketed by row index, with the bucket id in the `address` column.
    """
    return packed(
        batch.append_column("address", pa.array(np.mod(batch["row"], num_buckets)))
        for batch in _compute_weighted_means(replicas)
    )


def _compute_weighted_means(replicas: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Compute the weighted mean of each matrix row across replicas.

    Uses double precision so the result does not depend on how replicas are grouped.
    Each row must appear at most once per replica.
    """
    accumulators: dict[str, _WeightedRowAccumulator] = {}
    for replica in replicas:
        for name in replica["parameter"].unique().to_pylist():
            updates = replica.filter(pc.equal(replica["parameter"], name))
            values = to_matrix(updates["values"])
            accumulators.setdefault(name, _WeightedRowAccumulator(values.shape[1])).add(
                updates["row"].to_numpy(), updates["weight"].to_numpy(), values
            )
    return (acc.means(name) for name, acc in accumulators.items())


class _WeightedRowAccumulator:
    """Accumulates a weighted sum for each row of one matrix, in first-seen order."""

    def __init__(self, width: int):
        self.rows = np.zeros(0, np.int64)
        self.weights = np.zeros(0)
        self.values = np.zeros((0, width))

    def add(self, rows: np.ndarray, weights: np.ndarray, values: np.ndarray) -> None:
        if len(new_rows := rows[~np.isin(rows, self.rows)]):
            self.rows, self.weights = np.append(self.rows, new_rows), np.append(
                self.weights, np.zeros(len(new_rows))
            )
            self.values = np.vstack(
                [self.values, np.zeros((len(new_rows), values.shape[1]))]
            )
        indices = pc.index_in(rows, pa.array(self.rows)).to_numpy()
        self.weights[indices] += weights
        self.values[indices] += values * weights[:, None]

    def means(self, name: str) -> pa.RecordBatch:
        columns = pa.repeat(name, len(self.rows)), self.rows, self.weights
        means = from_matrix(self.values / self.weights[:, None])
        return pa.record_batch(
            [*columns, means], ["parameter", "row", "weight", "values"]
        )


def average_weights(weights: Weights, replicas: DataFrame) -> Weights:
    """Return `weights` with each row present in `replicas` replaced by its weighted mean across replicas."""
    mean = Summarizer.mean(array_to_vector("values"), F.col("weight"))
    means = (
        replicas.groupBy("parameter", "row")
        .agg(vector_to_array(mean, "float32").alias("values"))
        .toArrow()
    )
    return _replace_rows(weights, means)


def average_partial_means(weights: Weights, partial_means: GroupedData) -> Weights:
    """Return `weights` updated from the output of `compute_partial_means`, grouped by `address`.

    Equivalent to `average_weights` for tasks that each train and pre-aggregate several replicas.
    """

    def merge_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for means in _compute_weighted_means(
            opened(batch[row : row + 1])
            for batch in batches
            for row in range(len(batch))
        ):
            yield means.set_column(
                3, "values", means["values"].cast(pa.list_(pa.float32()))
            )

    return _replace_rows(
        weights, partial_means.applyInArrow(merge_means, MATRIX_ROWS).toArrow()
    )


def _replace_rows(weights: Weights, means: pa.Table) -> Weights:
    merged = dict(weights)
    for name in means["parameter"].unique().to_pylist():
        updates = means.filter(pc.field("parameter") == name)
        merged[name] = weights[name].copy()
        merged[name][updates["row"].to_numpy()] = to_matrix(updates["values"])
    return merged
