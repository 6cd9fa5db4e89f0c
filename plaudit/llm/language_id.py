"""Language identification with a string kernel.

The similarity of two texts is the number of byte n-grams of length up to `order` that they share (the blended-spectrum
presence kernel), normalised so that self-similarity is 1. One-vs-rest kernel ridge regression is solved in the span
of a few Nyström landmarks. The solution is then converted to one weight per landmark n-gram, so scoring a block of
texts takes a single matrix product.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED, uniform
from plaudit.llm.ridge import sum_arrays
from plaudit.llm.saved_models import load_model, save_model
from plaudit.llm.texts import (
    add_computed_columns,
    limit_arrow_batch_size,
    run_offsets,
    run_indices,
    to_bytes,
)
from plaudit.operators.ranking import top_per_group

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Each byte takes nine bits of an n-gram's code, which leaves 0 free as the end-of-text marker.
SYMBOL_BITS, SYMBOL_MASK = 9, 2**9 - 1
BLOCK_TEXTS, BLOCK_NGRAMS = 64, 2**14


@dataclass(frozen=True)
class KernelSettings:
    """Settings for the regression, which is fitted on a seeded sample of about `max_examples` full texts per language.

    The `landmarks` are split evenly across languages. Each is a training text, or a passage of `landmark_chars`
    characters from a longer one, which bounds the model size. Fitting fails if languages outnumber landmarks.
    """

    order: int = 4
    landmarks: int = 256
    landmark_chars: int = 2048
    max_examples: int = 10_000
    ridge: float = 0.01
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 1 <= self.order <= 6:
            raise ValueError("n-grams can have 1 to 6 bytes")


def extract_ngram_sets(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad a small batch of texts, then return the row index and code of each distinct n-gram."""
    data, lengths = to_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    symbols = np.pad(
        np.insert(
            data.astype(np.uint16) + 1, run_offsets(lengths)[1:].repeat(order), 0
        ),
        (0, order),
    )
    keys = run_indices(lengths + order)
    for offset in range(order):
        keys <<= SYMBOL_BITS
        keys |= symbols[offset : offset + len(keys)]
    keys.sort()

    # Shorter n-grams are prefixes of the longest ones, so they are already sorted.
    rows, codes = [], []
    for length in range(order, 0, -1):
        keys = keys[np.diff(keys, prepend=-1) != 0]
        first_symbol = (keys >> SYMBOL_BITS * (length - 1)) & SYMBOL_MASK
        last_symbol = keys & SYMBOL_MASK
        valid_keys = keys[(first_symbol > 0) & (last_symbol > 0)]
        rows.append(valid_keys >> SYMBOL_BITS * length)
        codes.append(valid_keys & (2 ** (SYMBOL_BITS * length) - 1))
        keys = keys >> SYMBOL_BITS
    return np.concatenate(rows), np.concatenate(codes)


@dataclass(frozen=True)
class NgramVocabulary:
    """Sorted codes of all n-grams that occur in a landmark. Other n-grams do not contribute to kernel values."""

    order: int
    codes: np.ndarray

    def product(
        self,
        texts: pa.Array,
        get_matrix_rows: Callable[[np.ndarray], np.ndarray],
        width: int,
    ) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix accessed through `get_matrix_rows`."""
        result = np.zeros((len(texts), width))
        for start in range(0, len(texts), BLOCK_TEXTS):
            block = result[start : start + BLOCK_TEXTS]
            rows, codes = extract_ngram_sets(
                texts.slice(start, BLOCK_TEXTS), self.order
            )
            ngram_counts = np.bincount(rows, minlength=len(block))
            indices = np.searchsorted(self.codes[:-1], codes)
            in_vocab = self.codes[indices] == codes
            presence = np.zeros((len(self.codes), len(block)), bool)
            presence[indices[in_vocab], rows[in_vocab]] = True
            active_indices = np.flatnonzero(np.bincount(indices[in_vocab]))
            for chunk in np.split(
                active_indices, range(BLOCK_NGRAMS, len(active_indices), BLOCK_NGRAMS)
            ):
                block += presence[chunk].astype(np.float32).T @ get_matrix_rows(chunk)
            block /= np.sqrt(np.maximum(ngram_counts, 1))[:, None]
        return result


@dataclass(frozen=True)
class Landmarks:
    """Bit-packed n-gram presence vectors of the landmarks, with their L2 norms."""

    spectrum: NgramVocabulary
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Landmarks":
        ngram_sets = [
            extract_ngram_sets(texts.slice(row, 1), order)[1]
            for row in range(len(texts))
        ]
        codes = np.unique(np.concatenate(ngram_sets))
        bits = np.zeros((len(codes), (len(ngram_sets) + 7) // 8), np.uint8)
        for row, ngrams in enumerate(ngram_sets):
            bits[np.searchsorted(codes, ngrams), row // 8] |= 128 >> row % 8
        return cls(
            NgramVocabulary(order, codes),
            bits,
            np.sqrt([len(ngrams) for ngrams in ngram_sets]),
        )

    def presence(self, ngram_indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self.bits[ngram_indices], axis=1, count=len(self.norms)
        ).astype(np.float32)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return self.spectrum.product(texts, self.presence, len(self.norms)) / self.norms

    def folded(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights that produce the same scores."""
        scaled = coefficients / self.norms[:, None]
        chunks = (
            slice(start, start + BLOCK_NGRAMS)
            for start in range(0, len(self.bits), BLOCK_NGRAMS)
        )
        return np.concatenate(
            [self.presence(chunk) @ scaled for chunk in chunks]
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    spectrum: NgramVocabulary | None = None
    weights: np.ndarray | None = None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score` from 0 to 1, replacing columns of those names. Only `text` is read.

        Returns `und` with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties go to the language that sorts first.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        return add_computed_columns(
            docs, "text", self._best, "lang_pred string, score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        fields, arrays = {"languages": self.languages}, {}
        if self.languages:
            fields["order"], arrays = self.spectrum.order, {
                "codes": self.spectrum.codes,
                "weights": self.weights,
            }
        save_model(spark, path, "language identifier", fields, arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        fields, arrays = load_model(spark, path, "language identifier")
        if not fields["languages"]:
            return cls([])
        return cls(
            fields["languages"],
            NgramVocabulary(fields["order"], arrays["codes"]),
            arrays["weights"],
        )

    def _best(self, texts: pa.Array) -> list:
        scores = self.spectrum.product(
            texts, self.weights.__getitem__, len(self.languages)
        )
        has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
        preds = pa.array(self.languages).take(scores.argmax(axis=1))
        return [
            pc.if_else(has_letter, preds, UNDETERMINED),
            pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        ]


def fit_language_identifier(
    docs: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageIdentifier:
    """Fit on rows with a non-null `lang` and at least one letter in `text`. `doc_id` is only used to seed sampling."""
    labelled = docs.select("doc_id", F.col("lang").cast("string"), "text")
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(LETTER))
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(settings.landmarks + 1).collect()
    )
    if len(lang_counts) > settings.landmarks:
        raise ValueError(
            f"there are more languages than the {settings.landmarks} landmarks"
        )
    languages = sorted(lang_counts)
    if not languages:
        return LanguageIdentifier(languages)

    passages = _select_landmark_passages(labelled, lang_counts, settings)
    landmarks = Landmarks.of(passages, settings.order)

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        kernel = landmarks.kernel(batch["text"])
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        return kernel.T @ np.hstack([kernel, targets])

    dim = len(passages)
    examples = _sample_by_language(
        labelled, lang_counts, settings.max_examples, settings
    ).select("lang", "text")
    sums = sum_arrays(
        limit_arrow_batch_size(examples),
        build_normal_equations,
        (dim, dim + len(languages)),
    )
    # Duplicate landmarks make the system singular, which least squares tolerates.
    system = sums[:, :dim] + settings.ridge * landmarks.kernel(passages)
    coefficients = np.linalg.lstsq(system, sums[:, dim:], rcond=1e-12)[0]
    return LanguageIdentifier(
        languages, landmarks.spectrum, landmarks.folded(coefficients)
    )


def _sampling_key(settings: KernelSettings, salt: str = "sample") -> Column:
    return uniform(settings.seed, salt, "doc_id", "text")


def _sample_by_language(
    docs: DataFrame, lang_counts: dict[str, int], size: int, settings: KernelSettings
) -> DataFrame:
    """Sample about `size` rows per language, keeping all rows of languages that have fewer."""
    rates = F.map_from_arrays(
        F.lit(list(lang_counts)),
        F.lit([size / count for count in lang_counts.values()]),
    )
    return docs.filter(_sampling_key(settings) < rates[F.col("lang")])


def _select_landmark_passages(
    docs: DataFrame, lang_counts: dict[str, int], settings: KernelSettings
) -> pa.Array:
    per_language = settings.landmarks // len(lang_counts)
    slack = F.greatest(F.length("text") - settings.landmark_chars, F.lit(0))
    passage = F.substring(
        "text",
        (_sampling_key(settings, "passage") * slack).cast("int") + 1,
        settings.landmark_chars,
    )
    # A small sample almost always contains the rows with the lowest sampling keys, which avoids a full sort.
    for pool in (
        _sample_by_language(docs, lang_counts, 4 * per_language + 20, settings),
        docs,
    ):
        candidates = pool.select(
            "lang", _sampling_key(settings).alias("lot"), passage.alias("text")
        )
        selected = top_per_group(
            candidates, ["lang"], ["lot"], per_language, "rank"
        ).toArrow()
        if selected.num_rows == sum(
            min(per_language, count) for count in lang_counts.values()
        ):
            break
    return selected.sort_by([("lang", "ascending"), ("rank", "ascending")])[
        "text"
    ].combine_chunks()
