"""Helpers for building tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.plans.sql import expected_sql
from plaudit.runtime import files
from plaudit.sources.stored import COMMIT_MARKER
from plaudit.sources.tables import SCHEMAS, table_path


def _arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, ddl, rows):
    return spark.createDataFrame(_arrow_table(ddl, rows))


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[name], rows), path)


def write_tables(folder, **rows_by_table):
    """Write every table to `folder` and return its path. Tables with no rows given are written empty."""
    for name in SCHEMAS:
        write_table(table_path(folder, name), name, rows_by_table.get(name, ()))
    return str(folder)


def run_expected_sql(job_name, data_dir):
    """Run a job's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(expected_sql(job_name)).to_arrow_table()


def to_tuples(rows):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, pa.Table):
        return [tuple(row.values()) for row in rows.to_pylist()]
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def _round_if_float(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""
    actual, expected = (
        Counter(map(_round_if_float, to_tuples(rows))) for rows in (actual, expected)
    )
    extra = actual - expected
    missing = expected - actual
    assert not (
        extra or missing
    ), f"{len(extra)} extra: {list(extra)[:3]}; {len(missing)} missing: {list(missing)[:3]}"


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def fail_before_commit(path_substring=""):
    """Make writes to matching paths fail after the data is written but before the commit marker is."""
    write_text = files.write_text

    def failing_write_text(spark, path, text):
        if path.endswith(COMMIT_MARKER) and path_substring in path:
            raise InterruptedError(path)
        write_text(spark, path, text)

    return patch.object(files, "write_text", failing_write_text)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffle_metric(node, metric_name):
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return _shuffle_metric(
            (
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            ),
            metric_name,
        )
    node_value = (
        node.metrics().apply(metric_name).value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return node_value + sum(
        _shuffle_metric(node.children().apply(i), metric_name)
        for i in range(node.children().size())
    )


def shuffled_rows(collected_df):
    """Return the number of shuffle records written by an already collected DataFrame."""
    return _shuffle_metric(
        collected_df._jdf.queryExecution().executedPlan(), "shuffleRecordsWritten"
    )


def shuffled_bytes(collected_df):
    return _shuffle_metric(
        collected_df._jdf.queryExecution().executedPlan(), "shuffleBytesWritten"
    )


@contextmanager
def recorded_plans(spark):
    """Yield a list, filled on exit with the physical plans of all queries run in the block, including eager ones."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_id = get_last_execution_id() + 1
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    plans += [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in range(first_id, get_last_execution_id() + 1)
    ]


@contextmanager
def moved_bytes(spark):
    """Yield a Counter, filled on exit with the bytes `shuffled` and `written` by all jobs run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    byte_counts = Counter()
    sc.addJobTag(tag)
    try:
        yield byte_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            byte_counts.update(
                shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes()
            )
    assert byte_counts.total()
