"""A quality classifier: Gaussian kernel ridge regression over text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel, so one pass over the labelled documents
yields the normal equations. These are accumulated per fold, which lets a second pass compute an out-of-fold score
for every document. Isotonic regression then calibrates those scores into probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED, seeded_hash
from plaudit.llm.ridge import sum_arrays
from plaudit.llm.saved_models import load_model, save_model
from plaudit.llm.text_statistics import STATISTICS, compute_text_statistics
from plaudit.llm.texts import add_computed_columns
from plaudit.operators.joins import join_dimensions
from plaudit.runtime.batches import from_matrix, to_matrix
from plaudit.runtime.scratch import materialise

# Ridge targets are 0 or 1. Calibration uses a fine-grained score histogram whose outermost bins are unbounded.
SCORE_BIN_EDGES = np.linspace(-0.5, 1.5, 1001)
# Floor on the standard deviation, so scaling does not amplify statistics that are nearly constant in the training set.
MIN_STDDEV = 0.05
PREDICTION_SCHEMA = "score double, predicted int"


@dataclass(frozen=True)
class QualitySettings:
    """`bandwidth` is the kernel width in standard deviations per statistic; `threshold` is the lowest passing score."""

    features: int = 256
    bandwidth: float = 1.0
    ridge: float = 0.1
    folds: int = 5
    threshold: float = 0.7
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel with the given bandwidth along each axis."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), num_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, num_features),
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. `calibration` holds ascending ridge scores and their probabilities, for interpolation."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    calibration: tuple[np.ndarray, np.ndarray]
    threshold: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the probability of good quality) and `predicted`, replacing existing columns with those names.

        Only `text` is read, and null text is scored as an empty string.
        """
        return add_computed_columns(
            docs,
            "text",
            lambda texts: self._judge(compute_text_statistics(texts)),
            PREDICTION_SCHEMA,
        )

    def score_described(self, doc_features: DataFrame) -> DataFrame:
        """Like `score`, but takes the output of `extract_features` to avoid reading the texts again."""
        return add_computed_columns(
            doc_features,
            "statistics",
            lambda stats: self._judge(to_matrix(stats)),
            PREDICTION_SCHEMA,
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows predicted to be good quality, leaving their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("document")))
        return scored.filter("predicted = 1").select("document.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        arrays = vars(self.features) | {
            "weights": self.weights,
            "calibration": np.stack(self.calibration),
        }
        save_model(
            spark,
            path,
            "quality model",
            {"base_rate": self.base_rate, "threshold": self.threshold},
            arrays,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        fields, arrays = load_model(spark, path, "quality model")
        features = FourierFeatures(arrays["frequencies"], arrays["phases"])
        return cls(
            features,
            arrays["weights"],
            calibration=tuple(arrays["calibration"]),
            **fields
        )

    def _judge(self, statistics: np.ndarray) -> list:
        scores = np.interp(
            self.features(statistics) @ self.weights + self.base_rate, *self.calibration
        )
        return [pa.array(scores), pa.array((scores >= self.threshold).astype(np.int32))]


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics` for every row, materialised so that the texts are read only once."""
    doc_texts = docs.select("doc_id", "text")
    doc_features = add_computed_columns(
        doc_texts,
        "text",
        lambda texts: [from_matrix(compute_text_statistics(texts))],
        "statistics array<float>",
    )
    return materialise(doc_features.drop("text"), "statistics")


def fit_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on all rows of `doc_features` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Multiple labels for the same id are averaged. If only one class is present, every text gets that label as its
    score. If there are no labels, every score defaults to 1.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    # Duplicates have identical statistics and hash to the same fold, which prevents leakage between folds.
    fold = F.pmod(
        seeded_hash(settings.seed, "fold", "statistics"), settings.folds
    ).alias("fold")
    examples = materialise(
        join_dimensions(doc_features, doc_id=doc_labels).select(
            "statistics", "label", fold
        ),
        "examples",
    )

    stddevs = (
        F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
    )
    base_rate, *stddevs = examples.agg(
        F.coalesce(F.avg("label"), F.lit(1.0)),
        *(F.greatest(value, F.lit(MIN_STDDEV)) for value in stddevs)
    ).first()
    bandwidths = np.array(stddevs) * settings.bandwidth * np.sqrt(len(STATISTICS))
    feature_map = FourierFeatures.drawn(bandwidths, settings.features, settings.seed)

    def prepare_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            feature_map(to_matrix(batch["statistics"])),
            batch["label"].to_numpy(),
            batch["fold"].to_numpy(),
        )

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        features, targets, folds = prepare_batch(batch)
        augmented = np.column_stack([features, targets - base_rate])
        return np.stack(
            [
                features[folds == fold].T @ augmented[folds == fold]
                for fold in range(settings.folds)
            ]
        )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + settings.ridge * np.eye(settings.features),
            equations[:, -1],
        )

    fold_equations = sum_arrays(
        examples,
        compute_normal_equations,
        (settings.folds, settings.features, settings.features + 1),
    )
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.stack(
        [solve_ridge(total_equations - held_out) for held_out in fold_equations]
    )

    def compute_score_histogram(batch: pa.RecordBatch) -> np.ndarray:
        features, targets, folds = prepare_batch(batch)
        scores = (features * out_of_fold_weights[folds]).sum(axis=1) + base_rate
        bins = np.searchsorted(SCORE_BIN_EDGES, scores)
        return np.stack(
            [
                np.bincount(bins, values, len(SCORE_BIN_EDGES) + 1)
                for values in (None, scores, targets)
            ]
        )

    calibration = fit_isotonic(
        *sum_arrays(examples, compute_score_histogram, (3, len(SCORE_BIN_EDGES) + 1))
    )
    return QualityModel(
        feature_map,
        solve_ridge(total_equations),
        base_rate,
        calibration,
        settings.threshold,
    )


def fit_isotonic(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators, and return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, scores, labels = np.array(pools or [np.ones(3)]).T
    return scores / sizes, labels / sizes
