"""Test query plan properties that affect scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from plaudit import open_tables
from plaudit.operators.joins import find_hot_keys, join_dimensions, bloom_semi_join
from plaudit.operators.ranking import number_rows, top_per_group
from plaudit.plans.catalogue import all_jobs
from plaudit.runtime.sizing import repartition_if_small
from tests.support import (
    assert_same_rows,
    physical_plan,
    recorded_plans,
    settings,
    shuffled_rows,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one join key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(6000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(0, 6000, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, no_broadcasts, how):
    salted_df = join_dimensions(facts, how, key=dimension)
    assert_same_rows(salted_df, facts.join(dimension, "key", how))
    assert "Broadcast" not in physical_plan(salted_df)


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, facts, dimension, no_broadcasts
):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        assert find_hot_keys(facts, "key") == {0: 1 / 3}
        sizes = (
            join_dimensions(facts, "left", key=dimension)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in sizes) < 6000 / 6


def test_hot_key_count_scales_with_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}), recorded_plans(
        spark
    ) as plans:
        assert (
            len(
                find_hot_keys(
                    spark.range(6000).select((F.col("id") % 600).alias("key")), "key"
                )
            )
            == 600
        )
    assert "ReusedExchange" in plans[0] and "TakeOrdered" not in plans[0]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcasts
):
    matched_ids = {
        row.id
        for row in bloom_semi_join(
            spark.range(50_000), spark.range(0, 50_000, 10), "id"
        ).collect()
    }
    assert (
        matched_ids >= set(range(0, 50_000, 10))
        and len(matched_ids) < 5000 + 0.06 * 45_000
    )


def test_only_small_dimensions_are_broadcast(spark, facts, dimension):
    assert "BroadcastHashJoin" in physical_plan(
        join_dimensions(facts, "left", key=dimension)
    )
    assert "BroadcastHashJoin" not in physical_plan(
        join_dimensions(facts, "left", key=spark.range(10**9).toDF("key"))
    )


def test_exploded_facts_are_never_broadcast(spark):
    exploded_df = spark.range(100).select(
        F.explode(F.sequence("id", F.col("id") + 1000)).alias("key")
    )
    assert "Broadcast" not in physical_plan(
        join_dimensions(exploded_df, key=spark.range(10**9).toDF("key"))
    )


def test_row_numbering_avoids_single_partition(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            spark.range(1000).withColumn("tier", F.col("id") % 3),
            [F.desc("tier"), "id"],
            "n",
        )
    sorted_ids = sorted(range(1000), key=lambda row_id: (-(row_id % 3), row_id))
    assert_same_rows(numbered_df.select("n", "id"), enumerate(sorted_ids, start=1))
    assert len(numbered_df.inputFiles()) > 1
    assert number_rows(spark.range(0), ["id"], "n").isEmpty()


def test_top_per_group_applies_limit_before_shuffle(facts):
    plan = physical_plan(
        top_per_group(
            facts.withColumn("other", F.rand(1)), ["key"], ["other"], 3, "rank"
        )
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit.*Partial", plan)


def test_large_input_is_not_repartitioned(spark):
    large_df = spark.range(10**9)
    assert repartition_if_small(large_df) is large_df


@pytest.mark.parametrize(
    "name", ["monthly_activity", "cohort_activity_by_gender", "gender_counts_daily"]
)
def test_time_series_jobs_scan_posts_once_and_prune_text_column(spark, data_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = re.findall(
            r"(\w+)\.parquet\].*ReadSchema: (.*)",
            physical_plan(all_jobs()[name](spark, data_dir)),
        )
    assert sorted(table for table, _ in scans if table in ("reviews", "tips")) == [
        "reviews",
        "tips",
    ]
    assert not any("text" in schema for _, schema in scans)


def test_corpus_joins_shuffle_text_hashes_when_broadcast_is_disabled(
    spark, data_dir, no_broadcasts
):
    dataset = open_tables(spark, data_dir)
    join_plan = physical_plan(dataset.corpus_labels())
    assert (
        "Exchange"
        not in join_plan[join_plan.index("sha2") : join_plan.index("FileScan")]
    )

    with recorded_plans(spark) as plans:
        corpus_df = dataset.labelled_corpus()
        corpus_size = len(corpus_df.collect())
    assert (
        sum(bool(re.search("ReadSchema: .*text:string", plan)) for plan in plans) == 2
    )
    assert (
        shuffled_rows(corpus_df)
        < 2.3 * corpus_size
        < corpus_size + dataset.raw("reviews").count()
    )


def test_corpus_scans_reviews_once_when_dimensions_are_small(spark, data_dir):
    assert (
        physical_plan(open_tables(spark, data_dir).labelled_corpus()).count(
            "FileScan parquet [review_id"
        )
        == 1
    )


def test_aqe_splits_skewed_business_partition_in_state_report(
    spark, data_dir, no_broadcasts
):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        report_df = all_jobs()["sql_state_report"](spark, data_dir)
        report_df.collect()
    assert "SortMergeJoin(skew=true) [business_id" in physical_plan(report_df)
