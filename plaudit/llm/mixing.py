"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit its target. For the remainder, each document gets an
exponential random key divided by its quality, and documents are selected in key order until their word count reaches
the budget. The order is resolved in two passes, first across key bands and then within the band where the budget runs
out, so no source is ever sorted in a single task. The result is a cutoff key per source that tasks apply independently.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED, uniform
from plaudit.llm.columns import SYMBOL, WORD, count_matches, group_key, text_or_empty
from plaudit.operators.joins import join_dimensions
from plaudit.runtime.scratch import materialise

LEAST_QUALITY, MOST_QUALITY = 1e-12, 1e12


@dataclass(frozen=True)
class MixSettings:
    """`share` is the mix size as a fraction of the total word count; `max_epochs` caps the copies of each document."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the share cannot be negative, and at least one epoch must be allowed"
            )


def plain_text_quality() -> Column:
    """Return a quality score that is 1 for text without markup symbols and halves with each symbol per 20 bytes."""
    return F.pow(
        0.5,
        20
        * count_matches(SYMBOL)
        / F.greatest(F.octet_length(text_or_empty()), F.lit(1)),
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` over the sources in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    partitioned = (
        docs.select(F.col("source").cast("string")).distinct().repartitionByRange(order)
    )
    sources = materialise(
        partitioned.withColumn("range", F.spark_partition_id()), "sources"
    )
    preceding_count = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    partition_offsets = (
        sources.groupBy("range").count().select("range", preceding_count.alias("start"))
    )
    rank = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = F.lit([float(value) for value in cycle])[(rank % len(cycle)).cast("int")]
    return sources.join(F.broadcast(partition_offsets), "range").select(
        "source", weight.alias("weight")
    )


def build_mix_report(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Report how each row is sampled: `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source`.

    Sizes are in words. `weights` has `source` and `weight` columns; null is a valid source, and sources without a
    positive weight contribute nothing. Any shortfall caused by `max_epochs` is redistributed to the other sources by
    weight. Documents are never split, so a source misses its target by at most half a document. Documents without
    words are never selected, those without a positive `quality` (by default `plain_text_quality`) are sampled last, and
    rows with the same id, text and quality are sampled together. The result depends on the seed, not on partitioning.
    """
    keyed_docs = materialise(
        docs.select("doc_id", "source", *_sampling_columns(quality, settings)), "drawn"
    )
    with_plan = join_dimensions(
        keyed_docs, group=_build_sampling_plan(keyed_docs, weights, settings)
    ).withColumn("copies", _num_copies())
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return with_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated `copies` times (see `build_mix_report`)."""
    keyed_docs = materialise(
        docs.select(*_sampling_columns(quality, settings)), "drawn"
    )
    full_docs = docs.select(
        F.struct("*").alias("document"), *_sampling_columns(quality, settings)
    )
    with_plan = join_dimensions(
        full_docs,
        key_source=keyed_docs,
        group=_build_sampling_plan(keyed_docs, weights, settings),
    )
    return with_plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), _num_copies()))
    ).select("document.*")


def _sampling_columns(quality: Column | None, settings: MixSettings) -> list[Column]:
    """Return columns for each document's source group, word count and log sampling key."""
    quality = F.nanvl(
        (plain_text_quality() if quality is None else quality).cast("double"),
        F.lit(0.0),
    )
    weight = F.least(F.greatest(quality, F.lit(LEAST_QUALITY)), F.lit(MOST_QUALITY))
    exponential = -F.log(
        F.greatest(uniform(settings.seed, "mix", "doc_id", "text"), F.lit(2.0**-53))
    )
    key = F.log(exponential / weight)
    return [
        group_key("source").alias("group"),
        count_matches(WORD).alias("size"),
        key.alias("key"),
    ]


def _num_copies() -> Column:
    is_selected = F.coalesce(F.col("key") < F.col("cutoff"), F.lit(False))
    return F.when(
        F.col("size") > 0, F.col("epochs") + is_selected.cast("int")
    ).otherwise(0)


def _build_sampling_plan(
    keyed_docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target, full epochs, and the cutoff key below which a document gets an extra copy."""
    sources = _compute_source_targets(keyed_docs, weights, settings)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    sources = sources.withColumns(
        {"epochs": epochs, "budget": F.col("target") - epochs * F.col("source_size")}
    )
    plan = sources.join(
        _compute_key_cutoffs(keyed_docs, sources.filter("budget > 0")), "group", "left"
    )
    return materialise(
        plan.select("group", "source_size", "target", "epochs", "cutoff"), "plan"
    )


def _compute_source_targets(
    keyed_docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    sizes = keyed_docs.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = weights.filter("weight > 0").groupBy(group_key("source").alias("group"))
    weights = weights.agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    sources = materialise(
        sizes.join(weights, "group", "left").fillna({"weight": 0.0}), "sources"
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * settings.max_epochs

    level = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (settings.share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level or math.isclose(next_level, level, rel_tol=1e-14):
            return sources.withColumn(
                "target", F.least(weight * level, max_words.cast("double"))
            )
        level = next_level


def _compute_key_cutoffs(keyed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the key at which each source's cumulative word count is closest to its budget."""
    # The log of an exponential key has density below 1 regardless of the quality scores. With this many bands per
    # unit, both documents per band and bands per source are roughly the square root of the source's document count.
    scale = F.sqrt("documents")
    banded = join_dimensions(
        keyed_docs, group=sources.select("group", "budget", scale.alias("scale"))
    )
    banded = banded.withColumn("band", F.floor(F.col("key") * F.col("scale")))

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("group").orderBy(order_col)
        ) - F.col("words")

    bands = banded.groupBy("group", "scale", "budget", "band").agg(
        F.sum("size").alias("words")
    )
    bands = bands.withColumn(
        "left", F.col("budget") - sum_preceding_words("band")
    ).filter("left >= 0 AND left < words")
    cutoff_bands = materialise(bands.select("group", "scale", "band", "left"), "bands")

    boundary_docs = join_dimensions(keyed_docs, group=cutoff_bands).filter(
        F.floor(F.col("key") * F.col("scale")) == F.col("band")
    )
    keys = boundary_docs.groupBy("group", "scale", "band", "left", "key").agg(
        F.sum("size").alias("words")
    )
    keys = keys.withColumn(
        "refused", sum_preceding_words("key") + F.col("words") / 2 > F.col("left")
    )
    end_of_band = F.min((F.col("band") + 1) / F.col("scale"))
    first_rejected_key = F.min(F.when(F.col("refused"), F.col("key")))
    return keys.groupBy("group").agg(
        F.coalesce(first_rejected_key, end_of_band).alias("cutoff")
    )
