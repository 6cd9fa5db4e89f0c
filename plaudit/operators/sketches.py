"""Approximate aggregations using mergeable sketches. Tasks shuffle a few kilobytes per group instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.text import adjacent_pairs, normalise, tokens
from plaudit.operators.joins import join_dimensions

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Number of intermediate tasks that merge the sketches of a large scan before the final single-task merge.
MERGE_FANOUT = 256


def _distinct_sketch(hashes: Column) -> Column:
    return F.hll_sketch_agg(hashes, REGISTER_BITS)


def _distinct_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge_group", F.spark_partition_id() % MERGE_FANOUT)


def active_users(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Count posts and estimate distinct users per country and `period` (each month, each year and `all`).

    Yearly and overall estimates are unions of the monthly sketches, so the posts are scanned once.
    """
    valid_posts = posts.select("user_id", "business_id", "month_end").dropna()
    monthly_sketches = (
        join_dimensions(valid_posts, business_id=places)
        .groupBy("country", "month_end")
        .agg(
            F.count("*").alias("posts"),
            _distinct_sketch(F.xxhash64("user_id")).alias("users"),
        )
    )
    periods = F.array(
        F.date_format("month_end", "yyyy-MM"),
        F.date_format("month_end", "yyyy"),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("posts").alias("posts"),
            _distinct_estimate("users").alias("active_users"),
        )
    )


def percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentages: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, returning (by..., percentile, count, value_col).

    Intended for low-cardinality values such as lengths. Their histogram is smaller than a quantile
    sketch, is merged by many tasks rather than one per group, and is exact.
    """
    window = Window.partitionBy(*by)
    histogram = (
        df.groupBy(*by, value_col)
        .agg(F.count(value_col).alias("rows"))
        .filter(F.col("rows") > 0)
    )
    return (
        histogram.withColumn("count", F.sum("rows").over(window))
        .withColumn("up_to", F.sum("rows").over(window.orderBy(value_col)))
        .withColumn("percentile", F.explode(F.lit(list(percentages))))
        .filter(F.col("up_to") * 100 >= F.col("count") * F.col("percentile"))
        .groupBy(*by, "percentile", "count")
        .agg(F.min(value_col).alias(value_col))
    )


def frequent_words(
    df: DataFrame, by: Sequence[str], text_col: str = "text", support: float = 0.001
) -> DataFrame:
    """Find the words with a relative frequency of at least `support` in each group.

    Returns (by..., word, occurrences, total_words). No word with a frequency below `support / 2` is reported,
    and the count error is less than `support / 4` of the group's total words.
    """
    # The sketch's count error is at most 3.5 / max_tracked of the total word count.
    max_tracked = int(16 / support)
    words = _with_merge_group(df).select(
        *by, "_merge_group", F.explode(tokens(normalise(text_col))).alias("word")
    )
    partial_sketches = words.groupBy(*by, "_merge_group").agg(
        F.count("*").alias("uses"),
        F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
    )
    merged = partial_sketches.groupBy(*by).agg(
        F.sum("uses").alias("total_words"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {int(2 / support)})"
        ).alias("top"),
    )
    candidates = merged.select(
        *by, F.inline("top").alias("word", "occurrences"), "total_words"
    )
    return candidates.filter(
        F.col("occurrences") >= F.col("total_words") * support * 0.75
    )


def vocabulary_size(
    documents: DataFrame, by: Sequence[str], text_col: str = "review"
) -> DataFrame:
    """Estimate distinct words and bigrams per group of normalised texts. `review_count` and `total_words` are exact."""
    bigrams = (
        _with_merge_group(documents)
        .select(*by, "_merge_group", tokens(text_col).alias("words"))
        .select(*by, "_merge_group", F.posexplode_outer(adjacent_pairs("words")))
    )
    first = F.col("col.first_word")
    second = F.col("col.second_word")
    # Sketch aggregates run in interpreted mode, so precompute their inputs in a step that uses codegen.
    sketch_inputs = F.struct(
        (F.zeroifnull("pos") == 0).alias("opens_text"),
        F.when(first.isNotNull(), F.xxhash64(first)).alias("word"),
        F.when(second.isNotNull(), F.xxhash64(first, second)).alias("pair"),
    )
    partial_sketches = (
        bigrams.select(*by, "_merge_group", F.inline(F.array(sketch_inputs)))
        .groupBy(*by, "_merge_group")
        .agg(
            F.count_if("opens_text").alias("texts"),
            F.count("word").alias("uses"),
            _distinct_sketch(F.col("word")).alias("words"),
            _distinct_sketch(F.col("pair")).alias("pairs"),
        )
    )
    return partial_sketches.groupBy(*by).agg(
        F.sum("texts").alias("review_count"),
        F.sum("uses").alias("total_words"),
        _distinct_estimate("words").alias("distinct_words"),
        _distinct_estimate("pairs").alias("distinct_pairs"),
    )
