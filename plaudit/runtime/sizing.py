"""Size-based broadcast and partitioning heuristics. None of them triggers a Spark job."""

from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20
# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 256 * 2**10


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, capped at the total size of the plan's inputs.

    Spark estimates a join's size as the product of both sides, which overestimates joins on a unique key.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to produce one split per core, to parallelise expensive per-row work.

    Larger inputs are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * MIN_SPLIT_BYTES
        else df
    )
