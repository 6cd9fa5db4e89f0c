"""Tests for WARC round trips and corrupt archive handling. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from plaudit.llm import jobs
from plaudit.llm.warc import (
    list_archives,
    build_page_index,
    read_archives,
    write_archives,
)
from plaudit.llm.warc_records import iter_gzip_members, parse_record
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_same_rows, make_dataframe, to_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 5
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.com/a b\r\nWARC-Type: é", WARC_LIKE_PAYLOAD),
    *(
        (page_id, "http://example.com/hot", WARC_LIKE_PAYLOAD)
        for page_id in range(10, 40)
    ),
    *(
        (page_id, None, html)
        for page_id, html in [
            (4, "x" * 99),
            (5, "x" * 99),
            (7, "é" * 50),
            (6, "é" * 50),
        ]
    ),
    *[(8, None, random_text(0, 200_000))] * 2,
    (None, None, WARC_LIKE_PAYLOAD),
]


def expected_index(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def make_external_record(payload, length_error=0):
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = "WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    header += f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(block) + length_error}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_job_round_trips_every_page(spark, data_dir):
    pages = to_tuples(pq.read_table(f"{data_dir}/pages.parquet"))
    assert_same_rows(
        jobs.archived_pages(spark, data_dir).drop("url"), expected_index(pages)
    )


def test_round_trips_edge_case_pages_across_archives_and_ignores_lost_task_output(
    spark, tmp_path, no_broadcasts
):
    pages = with_clashing_columns(make_dataframe(spark, PAGE_SCHEMA, EDGE_CASE_PAGES))
    folder = str(tmp_path / "the crawl")
    assert write_archives(pages, folder, archive_bytes=1000).count() > 8
    archive_paths = sorted(Path(folder).glob("*.warc.gz"))
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(WARC_LIKE_PAYLOAD.encode())
            for path in archive_paths
        )
        == 1
    )
    shutil.copy(archive_paths[0], f"{folder}/part-00000-lost.warc.gz")

    index = build_page_index(read_archives(list_archives(spark, folder)))
    assert_same_rows(index.drop("url"), expected_index(EDGE_CASE_PAGES))
    assert (
        index.filter("page_id = 3").first().url
        == "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, folder)


def test_handles_empty_input(spark, tmp_path):
    assert build_page_index(
        read_archives(
            write_archives(
                make_dataframe(spark, PAGE_SCHEMA, []), str(tmp_path / "crawl")
            )
        )
    ).isEmpty()


def test_reports_each_corruption_type_and_continues_reading():
    valid_member, large_member = (
        gzip.compress(make_external_record(payload))
        for payload in (b"fine", random.Random(0).randbytes(10**5))
    )
    members = [
        (large_member, None),
        (
            gzip.compress(make_external_record(b"fine").replace(b"fine", b"fake")),
            "wrong payload digest",
        ),
        (
            gzip.compress(make_external_record(b"fine").replace(b"Payload", b"Block")),
            "wrong block digest",
        ),
        (
            gzip.compress(make_external_record(b"fine", length_error=-1)),
            "wrong content length",
        ),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (valid_member[:-8] + bytes(8), "unreadable gzip member"),
        (gzip.compress(bytes(10**8)), "unreadable gzip member"),
        (valid_member, None),
        (large_member[:50_000], "unreadable gzip member"),
    ]
    stream = io.BytesIO(b"".join(member for member, _ in members))
    actual = [
        (offset, parse_record(member).get("problem"))
        for offset, member in iter_gzip_members(stream, 10**6)
    ]
    assert actual == [
        (sum(len(member) for member, _ in members[:n]), problem)
        for n, (_, problem) in enumerate(members)
    ]


def test_corrupt_external_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "old.warc.gz").write_bytes(
        gzip.compress(make_external_record(b"fine")) + b"rubbish"
    )
    archives = list_archives(spark, str(tmp_path))
    lenient_records = read_archives(archives, strict=False).select("payload", "problem")
    assert to_tuples(lenient_records) == [
        (b"fine", None),
        (None, "unreadable gzip member"),
    ]
    with pytest.raises(PythonException, match="old.warc.gz"):
        read_archives(archives).collect()
