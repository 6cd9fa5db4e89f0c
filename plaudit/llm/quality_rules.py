"""Quality rules whose limits adapt to each language and source.

Each metric's typical range is estimated from a mergeable quantile sketch that tasks build in parallel. A document
fails if it lies far outside that range. Limits are outlier fences based on the interquartile range (IQR) rather than
extreme quantiles, so a clean source loses no documents and outliers in a noisy source do not loosen its limits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.llm.columns import SYMBOL, WORD, count_matches, group_key, text_or_empty
from plaudit.operators.joins import join_dimensions
from plaudit.runtime.scratch import materialise

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT place, unnest(range(len(words))) AS start,
           unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
), repeated AS (
    SELECT place, start FROM windows WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place, a, b, c) > 1
), covered AS (
    SELECT place, count(DISTINCT start + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY place
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (place)
"""


@dataclass(frozen=True)
class QualityRule:
    """Limits on the per-word rate of the `count` column.

    The limits lie `spreads` times the IQR from the median. `least_spread` is a floor on the IQR for groups with
    almost no variation, such as when most of their documents contain no symbols.
    """

    name: str
    count: str
    spreads: float
    least_spread: float
    two_sided: bool = False


@dataclass(frozen=True)
class RuleSettings:
    """Groups with fewer than `min_group` documents fall back to their language's limits, then to corpus-wide limits."""

    rules: Sequence[QualityRule] = (
        QualityRule(
            "word_length", "word_chars", spreads=6, least_spread=0.2, two_sided=True
        ),
        QualityRule("symbols", "n_symbols", spreads=6, least_spread=0.015),
        QualityRule("duplicate_lines", "n_dup_lines", spreads=6, least_spread=0.01),
        QualityRule("repetition", "n_repeat_words", spreads=6, least_spread=0.07),
    )
    min_words: int = 50
    max_repeat_percent: int = 50
    min_group: int = 50
    sketch_accuracy: int = 10_000


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return `passthrough_cols` followed by the `COUNTS` of each full text. All counts are 0 for null text."""
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
    tokenised = docs.select(
        *passthrough_cols,
        count_matches(SYMBOL).alias("n_symbols"),
        lines.alias("lines"),
        with_pushdown_barrier(
            F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)
        ).alias("words"),
    )
    counts = {
        "n_words": F.array_size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.array_size("lines") - F.array_size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    with_trigrams = tokenised.withColumn("windows", _sorted_trigrams(F.col("words")))
    passthrough_names = tokenised.columns[: len(passthrough_cols)]
    return with_trigrams.select(
        *passthrough_names,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.array_size(words) - 2, F.lit(0))
    slices = [
        F.slice(words, start, num_trigrams).alias(name)
        for start, name in enumerate("abc", start=1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *slices,
            F.slice(F.sequence(F.lit(0), num_trigrams), 1, num_trigrams).alias("start"),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the word positions covered by a repeated trigram. `trigrams` must be sorted."""

    def positions_if_equal(left: Column, right: Column) -> Column:
        is_equal = (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )
        return F.when(
            is_equal,
            F.array(
                *(
                    trigram["start"] + offset
                    for trigram in (left, right)
                    for offset in range(3)
                )
            ),
        )

    num_pairs = F.greatest(F.array_size(trigrams) - 1, F.lit(0))
    positions = F.zip_with(
        F.slice(trigrams, 1, num_pairs),
        F.slice(trigrams, 2, num_pairs),
        positions_if_equal,
    )
    return F.array_size(F.array_distinct(F.flatten(F.array_compact(positions))))


def evaluate_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return one row per document: `doc_id`, the `COUNTS`, `base_failed`, `kept` and the names of its `broken_rules`.

    A document fails outright, and is excluded when computing limits, if it is shorter than `min_words` (including null
    and empty texts) or mostly repetition. A null `lang` or `source` forms its own group, limits are inclusive,
    duplicate rows are each counted and get the same result, and other columns are ignored.
    """
    counts = materialise(compute_text_counts(docs, "doc_id", *_group_keys()), "counts")
    evaluated = _apply_rules(
        join_dimensions(
            counts, "left", group=compute_adaptive_limits(counts, settings)
        ),
        settings,
    )
    return evaluated.select("doc_id", *COUNTS, "base_failed", "kept", "broken_rules")


def filter_by_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that `evaluate_rules` marks as `kept`, with all their columns."""
    counts = materialise(
        compute_text_counts(docs, F.struct("*").alias("document"), *_group_keys()),
        "counts",
    )
    evaluated = _apply_rules(
        join_dimensions(counts, group=compute_adaptive_limits(counts, settings)),
        settings,
    )
    return evaluated.filter("kept").select("document.*")


def compute_adaptive_limits(counts: DataFrame, settings: RuleSettings) -> DataFrame:
    """Compute each rule's `low` and `high` limit for every language and source `group`."""
    quartiles = F.struct(
        *(
            F.percentile_approx(
                _per_word_rate(rule), [0.25, 0.5, 0.75], settings.sketch_accuracy
            ).alias(rule.name)
            for rule in settings.rules
        )
    )
    rollup_stats = counts.filter(~_base_failed(settings)).rollup("language", "group")
    rollup_stats = materialise(
        rollup_stats.agg(F.count("*").alias("documents"), quartiles.alias("quartiles")),
        "quartiles",
    )
    reliable_quartiles = F.when(
        F.col("documents") >= settings.min_group, F.col("quartiles")
    )
    group_stats = rollup_stats.filter(F.isnotnull("group")).select(
        "language", "group", reliable_quartiles.alias("own")
    )
    language_stats = rollup_stats.filter(F.isnull("group")).select(
        "language", reliable_quartiles.alias("wider")
    )
    corpus_stats = rollup_stats.filter(F.isnull("language")).first()

    def build_rule_limits(rule: QualityRule) -> Column:
        corpus_quartiles = F.lit(
            corpus_stats["quartiles"][rule.name] if corpus_stats else None
        )
        rule_quartiles = F.coalesce(
            F.col("own")[rule.name], F.col("wider")[rule.name], corpus_quartiles
        )
        margin = rule.spreads * F.greatest(
            rule_quartiles[2] - rule_quartiles[0], F.lit(rule.least_spread)
        )
        low = rule_quartiles[1] - margin if rule.two_sided else F.lit(0.0)
        return F.struct(
            low.alias("low"), (rule_quartiles[1] + margin).alias("high")
        ).alias(rule.name)

    limits = F.struct(*map(build_rule_limits, settings.rules)).alias("limits")
    return join_dimensions(group_stats, language=language_stats).select("group", limits)


def _group_keys() -> list[Column]:
    return [
        group_key("lang").alias("language"),
        group_key("lang", "source").alias("group"),
    ]


def _per_word_rate(rule: QualityRule) -> Column:
    return F.try_divide(rule.count, "n_words")


def _base_failed(settings: RuleSettings) -> Column:
    num_words = F.col("n_words")
    return (num_words < settings.min_words) | (
        100 * F.col("n_repeat_words") > settings.max_repeat_percent * num_words
    )


def _apply_rules(counts: DataFrame, settings: RuleSettings) -> DataFrame:
    def name_if_violated(rule: QualityRule) -> Column:
        limits = F.col("limits")[rule.name]
        return F.when(
            ~_per_word_rate(rule).between(limits["low"], limits["high"]), rule.name
        )

    violations = F.array_compact(F.array(*map(name_if_violated, settings.rules)))
    base_failed = _base_failed(settings)
    passed = ~base_failed & (F.array_size(violations) == 0)
    return counts.withColumns(
        {"base_failed": base_failed, "kept": passed, "broken_rules": violations}
    )
