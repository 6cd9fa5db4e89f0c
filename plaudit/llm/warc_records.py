"""Serialise and parse WARC records (ISO 28500) stored as gzip members. Used by archive read and write tasks."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

GZIP_WINDOW, GZIP_MAGIC = 31, b"\x1f\x8b\x08"
READ_BYTES = 2**14
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def build_page_record(page: dict, warc_date: str) -> bytes:
    """Build a response record with the page's `payload`, or a revisit record without it if `refers_to` is set."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}"
    is_revisit = page["refers_to"] is not None
    block = block.encode() + BLANK_LINE + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URL_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["refers_to"], page["digest"]) if is_revisit else None
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def iter_gzip_members(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and content of each gzip member, decompressing incrementally.

    If a member is corrupt, truncated or larger than `max_bytes`, its content is None and reading resumes at the next.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        content = bytearray()
        consumed = 0
        while pending and len(content) <= max_bytes:
            try:
                content += decompressor.decompress(pending)
            except zlib.error:
                break
            consumed += len(pending)
            pending = b"" if decompressor.eof else stream.read(READ_BYTES)
        if decompressor.eof:
            yield offset, bytes(content) if len(content) <= max_bytes else None
            offset = offset + consumed - len(decompressor.unused_data)
            pending = decompressor.unused_data
        else:
            yield offset, None
            offset, pending = _find_next_member(stream, offset + 1)


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the position of the next gzip header at or after `offset`, and the bytes already read from there."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(READ_BYTES):
        overlap = buffer[1 - len(GZIP_MAGIC) :]
        offset = offset + len(buffer) - len(overlap)
        buffer = overlap + chunk
        if (magic_index := buffer.find(GZIP_MAGIC)) >= 0:
            return offset + magic_index, buffer[magic_index:]
    return offset, b""


def parse_record(member: bytes | None) -> dict:
    """Parse a member's WARC record into its fields and payload, reporting the first validation error as `problem`."""
    if member is None:
        return {"problem": "unreadable gzip member"}
    header, _, body = member.partition(BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/"):
        return {"problem": "not a WARC record"}
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "headers": list(fields.items()),
    }
    length = fields.get("content-length", "")
    if (
        not (length.isdecimal() and len(length) < 20)
        or body[int(length) :] != BLANK_LINE
    ):
        return record | {"problem": "wrong content length"}

    block = body[: int(length)]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    record["payload"] = block.partition(BLANK_LINE)[2] if is_http else block
    if not _is_digest_valid(fields.get("warc-block-digest"), block):
        return record | {"problem": "wrong block digest"}
    # These records declare the digest of a payload they do not fully contain, so it cannot be verified.
    is_partial = (
        record["record_type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if not is_partial and not _is_digest_valid(
        fields.get("warc-payload-digest"), record["payload"]
    ):
        return record | {"problem": "wrong payload digest"}
    return record


def _is_digest_valid(expected_digest: str | None, content: bytes) -> bool:
    """Verify a base32 or hex digest such as `sha1:...`. A missing digest passes; an unsupported algorithm fails."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
