"""Nearest-neighbour search over word vectors by cosine similarity.

The similarity matrix is computed in tiles of bounded size. Each task multiplies one tile's matrices and emits
only the top `k` per word, which avoids broadcasting the vectors or materialising all pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED, uniform
from plaudit.operators.ranking import top_per_group
from plaudit.runtime.batches import from_matrix, to_matrix
from plaudit.runtime.scratch import materialise

DEFAULT_NUM_NEIGHBOURS = 10
MIN_TILE_SIDE, MAX_TILE_SIDE = 256, 16_384
ROWS_PER_PRODUCT = 512
MAX_CELLS = 16_384
WORDS_PER_CENTROID = 128
KMEANS_ITERATIONS = 3
CALIBRATION_WORDS = 400
MATCH_SCHEMA = pa.schema(
    {"word": pa.string(), "neighbour": pa.string(), "cosine": pa.float64()}
)


def find_nearest_words(
    vectors: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Return (word, neighbour, neighbour_rank, cosine) for the exact `k` nearest neighbours of each (word, vector)."""
    words = _drop_zero_vectors(vectors)
    return _exact_search(words, words, words.count(), k)


def find_approximate_nearest_words(
    vectors: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    recall: float = 0.93,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate `find_nearest_words` by searching only each word's closest k-means cells. Cosines are exact.

    The number of cells to probe to reach `recall` depends on how clustered the vectors are, so it is
    calibrated against the exact neighbours of a sample of words.
    """
    words = _drop_zero_vectors(vectors)
    num_words = words.count()

    def sample_words(purpose: str, size: int) -> DataFrame:
        return words.filter(uniform(seed, purpose, "word") * num_words < size)

    num_cells = min(MAX_CELLS, max(1, math.isqrt(num_words)))
    centroids = _fit_centroids(
        sample_words("centres", num_cells * WORDS_PER_CENTROID), num_cells, seed
    )

    calibration_sample = sample_words("calibration", CALIBRATION_WORDS)
    ground_truth = _exact_search(
        calibration_sample, words, num_words, k, CALIBRATION_WORDS
    ).select("word", "neighbour")
    num_probes = (
        ground_truth.join(words.withColumnRenamed("word", "neighbour"), "neighbour")
        .select("word", F.get(_closest_cells(centroids, 1), 0).alias("cell"))
        .join(
            calibration_sample.select(
                "word", _closest_cells(centroids, num_cells).alias("cells")
            ),
            "word",
        )
        .agg(F.percentile_approx(F.array_position("cells", F.col("cell")), recall))
        .first()[0]
    )

    with_cells = materialise(
        words.withColumn("cells", _closest_cells(centroids, num_probes or 1)), "cells"
    )
    candidates = with_cells.withColumn("cell", F.get("cells", 0))
    queries = with_cells.withColumn("cell", F.explode("cells"))
    sizes = _cell_sizes(queries, candidates)
    return _search_cells(
        queries.join(sizes, "cell"), candidates.join(sizes, "cell"), num_words, k
    )


def _fit_centroids(words: DataFrame, num_cells: int, seed: int) -> Broadcast:
    """Fit spherical k-means with seeded initialisation, so the cells do not depend on input partitioning."""
    sc = words.sparkSession.sparkContext
    initial_vectors = (
        words.orderBy(uniform(seed, "first centres", "word"))
        .limit(num_cells)
        .toArrow()["vector"]
    )
    centroids = _l2_normalise(np.array(initial_vectors.to_pylist(), ndmin=2))
    vector_sum = vector_to_array(Summarizer.sum(F.col("direction"))).alias("total")
    points = words.withColumn("point", array_to_vector("vector"))
    points = Normalizer(inputCol="point", outputCol="direction").transform(points)
    for _ in range(KMEANS_ITERATIONS):
        cell = F.get(_closest_cells(sc.broadcast(centroids), 1), 0)
        sums = points.withColumn("cell", cell).groupBy("cell").agg(vector_sum)
        sums = sums.filter(F.exists("total", lambda value: value != 0)).toArrow()
        centroids[sums["cell"].to_numpy()] = _l2_normalise(
            to_matrix(sums["total"], centroids.shape[1])
        )
    return sc.broadcast(centroids)


def _closest_cells(centroids: Broadcast, num_cells: int) -> Column:
    """Return the `num_cells` cells whose centroids are nearest to each row's `vector`, nearest first."""

    @F.arrow_udf("array<int>")
    def rank_cells(vectors: pa.Array) -> pa.Array:
        chunks = np.array_split(
            to_matrix(vectors), math.ceil(len(vectors) / ROWS_PER_PRODUCT)
        )
        ranked = [
            np.argsort(-chunk @ centroids.value.T)[:, :num_cells].astype(np.int32)
            for chunk in chunks
        ]
        return from_matrix(np.vstack(ranked))

    return rank_cells("vector")


def _cell_sizes(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (cell, queries, candidates) counts, computed once and marked for broadcast (at most `MAX_CELLS` rows)."""
    sizes = queries.groupBy("cell").agg(F.count("*").alias("queries"))
    sizes = sizes.join(
        candidates.groupBy("cell").agg(F.count("*").alias("candidates")), "cell"
    )
    return F.broadcast(queries.sparkSession.createDataFrame(sizes.toArrow()))


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return materialise(
        vectors.select("word", "vector").filter(
            F.exists("vector", lambda value: value != 0)
        ),
        "vectors",
    )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _exact_search(
    queries: DataFrame, words: DataFrame, num_words: int, k: int, num_queries: int = 0
) -> DataFrame:
    single_cell_cols = {
        "cell": F.lit(0),
        "queries": F.lit(num_queries or num_words),
        "candidates": F.lit(num_words),
    }
    return _search_cells(
        queries.withColumns(single_cell_cols),
        words.withColumns(single_cell_cols),
        num_words,
        k,
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, num_words: int, k: int
) -> DataFrame:
    """Run a tiled search within each `cell`. Every row must include its cell's `queries` and `candidates` counts."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    tile_side = min(
        MAX_TILE_SIDE,
        max(MIN_TILE_SIDE, math.ceil(num_words / math.sqrt(2 * parallelism))),
    )

    def group_by_tile(df: DataFrame, this_side: str, other_side: str):
        num_blocks = {
            size_col: F.greatest(F.ceil(F.col(size_col) / tile_side), F.lit(1))
            for size_col in (this_side, other_side)
        }
        tiled = df.select(
            "cell",
            "word",
            "vector",
            F.pmod(F.xxhash64("word"), num_blocks[this_side]).alias(
                f"{this_side}_block"
            ),
            F.explode(F.sequence(F.lit(0), num_blocks[other_side] - 1)).alias(
                f"{other_side}_block"
            ),
        )
        # Both sides may derive from the same DataFrame; re-aliasing the columns avoids ambiguous references.
        return tiled.toDF(*tiled.columns).groupBy(
            "cell", "queries_block", "candidates_block"
        )

    cogrouped = group_by_tile(queries, "queries", "candidates").cogroup(
        group_by_tile(candidates, "candidates", "queries")
    )
    tile_matches = cogrouped.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k),
        "word string, neighbour string, cosine double",
    )
    ranked = top_per_group(
        tile_matches, ["word"], [F.desc("cosine"), "neighbour"], k, "neighbour_rank"
    )
    return ranked.select("word", "neighbour", "neighbour_rank", "cosine")


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not (queries.num_rows and candidates.num_rows):
        return MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("word")
    candidate_matrix = _l2_normalise(to_matrix(candidates["vector"])).T
    top_n = min(k + 1, candidates.num_rows)
    results = []
    for batch in queries.to_batches(ROWS_PER_PRODUCT):
        # Round so that identical vectors tie despite floating-point error.
        cosines = (_l2_normalise(to_matrix(batch["vector"])) @ candidate_matrix).round(
            12
        )
        cutoff = np.partition(cosines, -top_n, axis=1)[:, [-top_n]]
        rows, columns = np.nonzero(cosines >= cutoff)
        sort_order = np.lexsort((columns, -cosines[rows, columns], rows))
        top_indices = sort_order[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < top_n
        ]
        rows = rows[top_indices]
        columns = columns[top_indices]
        matches = [
            batch["word"].take(rows),
            candidates["word"].take(columns),
            cosines[rows, columns],
        ]
        results.append(pa.table(matches, schema=MATCH_SCHEMA))
    return pa.concat_tables(results).filter(pc.field("word") != pc.field("neighbour"))
