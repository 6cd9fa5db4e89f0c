"""A fixed set of numeric features describing a text's surface form, independent of language and topic."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plaudit.llm.texts import run_offsets, run_indices, run_sums, split_words, to_bytes

# Byte classes, each measured as a fraction of the text's length.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "word_length_spread",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` over each full text. All values are 0 for a null or empty text."""
    columns = (
        _byte_statistics(texts)
        | _word_statistics(texts)
        | {"repeated_lines": _duplicate_line_ratio(texts)}
    )
    return np.column_stack([columns[name] for name in STATISTICS]).astype(np.float32)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_id_frequencies(
    ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequency of each (text, id) pair and the distinct id count per text. Ids must be below 2^40."""
    keys, frequencies = np.unique(run_indices(counts) << 40 | ids, return_counts=True)
    return frequencies, np.bincount(keys >> 40, minlength=len(counts))


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, lengths = to_bytes(texts)
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, run_offsets(lengths)[1:-1])
        ]
    )
    shares = _share(histograms, lengths[:, None])
    # The square root keeps small shares of unusual bytes from being dwarfed by the large shares in junk text.
    class_stats = {
        name: np.sqrt(shares[:, list(byte_values)].sum(axis=1))
        for name, byte_values in BYTE_CLASSES.items()
    }
    return class_stats | {
        "byte_entropy": -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=1)
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, word_ids, counts = split_words(texts)
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)[word_ids]
    mean_length = _share(run_sums(lengths, counts), counts)
    variance = np.maximum(
        _share(run_sums(lengths**2, counts), counts) - mean_length**2, 0
    )

    frequencies, distinct_counts = _count_id_frequencies(word_ids, counts)
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, run_indices(distinct_counts), frequencies)

    text_indices = run_indices(counts)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = word_ids[starts]
    for step in (1, 2):
        ngram_keys = (
            trigrams.astype(np.int64) * len(vocabulary) + word_ids[starts + step]
        )
        trigrams = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
    trigram_counts = np.maximum(counts - 2, 0)
    return {
        "log_words": np.log1p(counts),
        "word_length": np.log1p(mean_length),
        "word_length_spread": np.log1p(np.sqrt(variance)),
        "short_words": _share(run_sums(lengths <= 3, counts), counts),
        "distinct_words": _share(distinct_counts, counts),
        "commonest_word": _share(max_frequencies, counts),
        "repeated_triples": _share(
            trigram_counts - _count_id_frequencies(trigrams, trigram_counts)[1],
            trigram_counts,
        ),
    }


def _duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonblank = pc.binary_length(lines).to_numpy() > 0
    counts = run_sums(is_nonblank, line_lists.value_lengths().to_numpy())
    _, distinct_counts = _count_id_frequencies(
        lines.filter(is_nonblank).dictionary_encode().indices.to_numpy(), counts
    )
    return _share(counts - distinct_counts, counts)
