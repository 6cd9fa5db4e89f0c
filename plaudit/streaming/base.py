"""Base class for streaming jobs, providing file sources, checkpointing and idempotent writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.dataset import Dataset
from plaudit.runtime import files
from plaudit.runtime.sizing import repartition_if_small
from plaudit.sources.stored import StoredTable
from plaudit.sources.tables import SCHEMAS

# Keep state in RocksDB rather than on the heap, and checkpoint changelogs rather than full snapshots.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCH_BYTES_PER_CORE = 256 * 2**20
BACKFILL_SLICES = 3


class StreamJob(ABC):
    """A streaming job that reads Parquet files from `inbox/<table>/<any folder>/` under its root folder.

    The dataset supplies the static tables, such as users and businesses.

    Spark may replay the last micro-batch after a restart. Writes are labelled with the batch ID, which gives
    exactly-once results. There is no watermark because posts can arrive years late.
    """

    inputs: tuple[str, ...]
    keeps_state = False

    def __init__(self, dataset: Dataset, folder: str):
        self.dataset = dataset
        self.spark = dataset.spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one stream for each of `inputs`."""
        [stream] = streams
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Update the stored tables with one micro-batch of the output of `prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def table(self, name: str, *key_columns: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", key_columns)

    def inbox(self, name: str) -> str:
        return f"{self.folder}/inbox/{name}"

    def arrived(self, name: str) -> DataFrame:
        """Read the current contents of an inbox, used to detect hot keys at job startup."""
        if not files.glob_paths(self.spark, f"{self.inbox(name)}/*"):
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            self.inbox(name), recursiveFileLookup=True
        )

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to `DataStreamWriter.trigger`."""
        cores = self.spark.sparkContext.defaultParallelism
        batch_bytes = BATCH_BYTES_PER_CORE * cores
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
        )
        streams = [
            reader.schema(SCHEMAS[name]).parquet(f"{self.inbox(name)}/*")
            for name in self.inputs
        ]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        with _with_defaults(
            self.spark, {**STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(cores)}
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(availableNow=True).awaitTermination()

    def deliver(self, name: str, df: DataFrame, label: str) -> None:
        """Atomically write rows to an inbox, unless it already contains that label."""
        target_path = f"{self.inbox(name)}/{label}"
        staging_path = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        if not files.glob_paths(self.spark, target_path):
            repartition_if_small(df).write.parquet(staging_path)
            files.move_into_place(self.spark, staging_path, target_path)

    def backfill(self) -> DataFrame:
        """Process the dataset's historical data one slice at a time and return the result. Idempotent."""
        history = {name: self.dataset.raw(name) for name in self.inputs}
        for slice_id in range(BACKFILL_SLICES):
            for name, df in history.items():
                in_slice = (
                    F.pmod(F.xxhash64(*df.columns), F.lit(BACKFILL_SLICES)) == slice_id
                )
                self.deliver(name, df.filter(in_slice), f"backfill-{slice_id}")
            self.catch_up()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with (
            _materialised_batch(batch) if self.keeps_state else nullcontext(batch)
        ) as batch_df:
            self.store(batch_df, f"batch_{batch_id}")


@contextmanager
def _materialised_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Compute and cache a micro-batch exactly once, so its state is committed even if a table skips it as a replay."""
    # Spark fails to cache a batch that declares a sort order; `coalesce` clears the ordering without a shuffle.
    cached_df = batch.coalesce(max(1, batch.rdd.getNumPartitions())).persist()
    try:
        cached_df.write.format("noop").mode("append").save()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def _with_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, for queries started within this context."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
