"""Write web pages to WARC archives and read them back, processing files in parallel.

Tasks stream the files through PyArrow, so archives can be stored on any shared file system that PyArrow supports.
"""

import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plaudit.llm.texts import limit_arrow_batch_size
from plaudit.llm.warc_records import (
    GZIP_WINDOW,
    iter_gzip_members,
    build_page_record,
    parse_record,
)
from plaudit.operators.joins import join_dimensions
from plaudit.runtime import files
from plaudit.runtime.batches import SLICE_BYTES, slice_batch
from plaudit.runtime.scratch import materialise
from plaudit.runtime.sizing import shuffle_partitions

MANIFEST_FILE = "manifest.parquet"
ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**28,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one WARC record per page to a new directory and return each archive's `path`, `records` and `bytes`.

    The payload is the UTF-8 encoded `html`, or empty if null. A null `url` is written as `about:blank`. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: pages with the smallest `page_id` (nulls last) become
    response records and the rest become revisit records. Other columns are ignored.

    An archive is renamed to its final name once complete, and is only visible to readers if the manifest lists it.
    Spark commits the manifest, so failed or retried tasks do not add extra records.
    """
    spark = pages.sparkSession
    if files.glob_paths(spark, output_dir):
        raise FileExistsError(output_dir)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns(
        {"bytes": F.octet_length("payload"), "digest": F.sha2("payload", 256)}
    )

    digests = materialise(
        pages.where(F.col("bytes") >= min_revisit_bytes).select("digest", "page_id"),
        "digests",
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    originals = materialise(originals.where("pages > 1").drop("pages"), "originals")
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    pages = join_dimensions(
        pages, "left", key_source=digests, digest=originals
    ).withColumn("refers_to", refers_to)
    pages = pages.withColumn(
        "payload", F.when(F.isnull("refers_to"), F.col("payload"))
    ).drop("original")

    output_uri = files.to_uri(spark, output_dir)
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in batches
            for chunk in slice_batch(batch)
            for page in chunk.to_pylist()
        )
        members = (
            zlib.compress(build_page_record(page, warc_date), gzip_level, GZIP_WINDOW)
            for page in rows
        )
        for first_member in members:
            filename = (
                f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
            )
            archive = _write_archive(
                output_uri,
                filename,
                itertools.chain([first_member], members),
                archive_bytes,
            )
            yield pa.RecordBatch.from_pylist([archive], ARCHIVE_SCHEMA)

    limit_arrow_batch_size(pages).mapInArrow(
        write_partition, from_arrow_schema(ARCHIVE_SCHEMA)
    ).write.parquet(f"{output_dir}/{MANIFEST_FILE}")
    return list_archives(spark, output_dir)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, accepting Hadoop's `s3a` scheme for S3."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _write_archive(
    output_uri: str, filename: str, members: Iterable[bytes], target_bytes: int
) -> dict:
    """Write gzip members until the archive reaches `target_bytes`, and return its manifest entry."""
    file_system, output_dir = _resolve_uri(output_uri)
    file_system.create_dir(output_dir)
    record_count = size = 0
    with file_system.open_output_stream(
        f"{output_dir}/.{filename}", compression=None, buffer_size=2**20
    ) as stream:
        for member in members:
            record_count, size = record_count + 1, size + stream.write(member)
            if size >= target_bytes:
                break
    file_system.move(f"{output_dir}/.{filename}", f"{output_dir}/{filename}")
    return {
        "path": f"{output_uri}/{quote(filename)}",
        "records": record_count,
        "bytes": size,
    }


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List each archive's `path` from the manifest or, if there is none, by searching recursively for `*.warc.gz`."""
    if files.glob_paths(spark, f"{archive_dir}/{MANIFEST_FILE}"):
        manifest = spark.read.schema(from_arrow_schema(ARCHIVE_SCHEMA)).parquet(
            f"{archive_dir}/{MANIFEST_FILE}"
        )
        # Rebuild the paths in case the directory has been moved since it was written.
        filename = F.substring_index("path", "/", -1)
        return manifest.withColumn(
            "path", F.concat(F.lit(f"{files.to_uri(spark, archive_dir)}/"), filename)
        )
    archives = spark.read.load(
        archive_dir,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return archives.select(F.col("_metadata.file_path").alias("path"))


def read_archives(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the archive at each `path` into rows matching `RECORD_SCHEMA`. Header names are lowercased.

    Each gzip member must contain one record with a correct Content-Length and matching digests. A record that is
    invalid or exceeds `max_record_bytes` fails the job; if `strict` is false, it is returned with `problem` set.
    The payload of an HTTP record is the raw body following the HTTP headers.
    """

    def iter_records(path: str) -> Iterator[tuple[dict, int]]:
        file_system, file_path = _resolve_uri(path)
        with file_system.open_input_file(file_path) as raw:
            for offset, member in iter_gzip_members(
                io.BufferedReader(raw, 2**20), max_record_bytes
            ):
                record = parse_record(member) | {"path": path, "offset": offset}
                if strict and "problem" in record:
                    raise ValueError(f"{record['problem']} at byte {offset} of {path}")
                yield record, len(member or path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record, size in iter_records(path):
                buffer.append(record)
                if (buffered_bytes := buffered_bytes + size) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    paths = archives.select("path").repartition(
        shuffle_partitions(archives.sparkSession), "path"
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from records written by `write_archives`, resolving revisits against their responses.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. Sizes and
    digests are computed from the payloads as read, so they are null for a revisit whose response is missing.
    """
    metadata = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.try_element_at("headers", F.lit("warc-page-id"))
        .try_cast("long")
        .alias("page_id"),
        F.coalesce(
            F.try_element_at("headers", F.lit("warc-refers-to")), "record_id"
        ).alias("holder"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "url",
    )
    metadata = materialise(metadata, "records")
    responses = metadata.where("record_type = 'response'")
    responses = responses.select(
        "holder", F.col("page_id").alias("original"), "payload_bytes", "payload_digest"
    )
    resolved = join_dimensions(
        metadata.drop("payload_bytes", "payload_digest"),
        "left",
        holder=responses.distinct(),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )
