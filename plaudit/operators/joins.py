"""Many-to-one joins from facts to dimensions, with handling for skewed join keys."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.runtime.sizing import estimated_bytes, fits_broadcast, shuffle_partitions

SAMPLE_BYTES = 16 * 2**20
MIN_SAMPLE_RATE = 0.01
# Minimum number of sampled rows for a key to count as hot, regardless of sample size.
MIN_HOT_ROWS = 8
# Bloom filter sizing, in 64-bit words. These settings give a false positive rate of about 5%.
MAX_FILTER_WORDS = 2**23
KEYS_PER_WORD = 8
BITS_PER_KEY = 4


def join_dimensions(
    facts: DataFrame,
    how: str = "inner",
    key_source: DataFrame | None = None,
    **dimensions: DataFrame,
) -> DataFrame:
    """Join facts to dimensions, each passed under its join key: `join_dimensions(posts, user_id=users)`.

    A dimension is broadcast if it is small enough. Otherwise a shuffle join is used, with hot keys
    salted across partitions. Hot keys are detected in a sample of the facts, or of `key_source` if
    given, which should have the same keys and be cheaper to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    joined = facts
    for key, dimension in dimensions.items():
        if fits_broadcast(dimension):
            joined = joined.join(F.broadcast(dimension), key, how)
        else:
            hot_keys = find_hot_keys(facts if key_source is None else key_source, key)
            # Spark estimates exploded facts at their pre-explode size, so an unhinted inner join would broadcast them.
            joined = _salted_join(
                joined.hint("merge") if how == "inner" else joined,
                dimension,
                key,
                hot_keys,
                how,
            )
    return joined


def prefilter_by_keys(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return a superset of the existing rows whose key is in `incoming`.

    Use before a join that preserves the incoming rows, to avoid shuffling a large table for a small batch.
    """
    keys = incoming.select(key)
    if fits_broadcast(existing) or not fits_broadcast(keys):
        return existing
    return existing.join(F.broadcast(keys), key, "left_semi")


def bloom_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame | None:
    """Semi-join to `keys` without shuffling `df`, allowing false positives. Return None if there are too many keys."""
    keys = keys.select(key)
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), key, "left_semi")
    bloom = _build_bloom_filter(df, keys, key)
    return None if bloom is None else df.join(*bloom, "left_semi")


def candidates(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose key is in `keys`, without shuffling `df`."""
    prefiltered = bloom_semi_join(df, keys, key)
    return df if prefiltered is None else prefiltered


def anti_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `keys`. With a Bloom filter, only possible matches are shuffled."""
    keys = keys.select(key)
    bloom = None if fits_broadcast(keys) else _build_bloom_filter(df, keys, key)
    if bloom is None:
        return join_dimensions(df, "left_anti", **{key: keys})
    false_positives = df.join(*bloom, "left_semi").join(keys, key, "left_anti")
    return false_positives.unionByName(df.join(*bloom, "left_anti"))


def _build_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, Column] | None:
    """Return the filter table and join condition, or None for too many keys or key types that hash differently."""
    if df.schema[key].dataType != keys.schema[key].dataType:
        return None
    num_words = max(1, math.ceil(keys.count() / KEYS_PER_WORD))
    if num_words > MAX_FILTER_WORDS:
        return None
    key_hash = F.xxhash64(key)
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    bloom = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    join_condition = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return F.broadcast(bloom), join_condition


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys."""
    return df.sample(
        min(1.0, max(MIN_SAMPLE_RATE, SAMPLE_BYTES / max(1, estimated_bytes(df)))),
        seed=0,
    )


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map each key that would fill at least half a shuffle partition to its share of the rows.

    The result size is bounded by twice the number of partitions.
    """
    counts = sample_for_skew(df.select(key)).groupBy(key).count()
    shares = counts.withColumn(
        "share", F.col("count") / counts.agg(F.sum("count")).scalar()
    )
    min_share = 1 / (2 * shuffle_partitions(df.sparkSession))
    hot_keys = shares.filter(
        (F.col("share") >= min_share) & (F.col("count") >= MIN_HOT_ROWS)
    ).collect()
    return {value: share for value, _, share in hot_keys if value is not None}


def _num_salt_buckets(key: str, hot_keys: dict, num_partitions: int) -> Column:
    """Return each key's salt bucket count: a capped power of four that keeps buckets well under a partition in size."""
    keys_by_bucket_count = defaultdict(list)
    for value, share in hot_keys.items():
        keys_by_bucket_count[
            min(num_partitions, 4 ** math.ceil(math.log(8 * share * num_partitions, 4)))
        ].append(value)
    num_buckets = F.lit(1)
    for count, values in keys_by_bucket_count.items():
        num_buckets = F.when(F.col(key).isin(values), count).otherwise(num_buckets)
    return num_buckets


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, hot_keys: dict, how: str
) -> DataFrame:
    num_partitions = shuffle_partitions(facts.sparkSession)
    num_buckets = _num_salt_buckets(key, hot_keys, num_partitions)
    # Salting by partition id spreads even identical rows and is stable across task retries.
    salt = F.spark_partition_id() % F.when(F.isnull(key), num_partitions).otherwise(
        num_buckets
    )
    return (
        facts.withColumn("_salt", salt)
        .join(
            dimension.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
            ),
            [key, "_salt"],
            how,
        )
        .drop("_salt")
    )
