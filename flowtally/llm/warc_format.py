"""The WARC record format: serialise records as column expressions and parse them from a stream."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = "\r\n"
RECORD_END = LINE_END * 2
MAX_HEADER_BYTES = 1 << 26
READ_BYTES = 1 << 20

BASE32_HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class MalformedArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


@dataclass(frozen=True)
class Record:
    """A WARC record. `head` is the raw header; `fields` maps lowercase field names to values."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        separator = EMPTY_LINE.search(self.block)
        return self.block[separator.end() :] if separator else b""

    def to_bytes(self) -> bytes:
        return self.head + self.block + RECORD_END.encode()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records one at a time from a decompressed stream.

    Blocks are delimited by Content-Length, so they may contain any bytes, including other records.
    """
    while version := stream.readline(MAX_HEADER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedArchiveError(
                f"Expected a record, but found {version[:40]!r}."
            )
        header = _read_header(stream)
        lines = HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
            "\n"
        )
        split_lines = (line.partition(":") for line in lines)
        fields = {
            name.lower(): value.strip(" \t\r")
            for name, colon, value in split_lines
            if colon
        }
        yield Record(
            version + header,
            fields,
            _read_block(stream, fields.get("content-length", "")),
        )


def format_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialise a record without the trailing RECORD_END. Null fields are omitted."""
    fields = {**fields, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat_ws(LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""), block)


def base32_sha1(value: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase base32, the encoding used in web archives."""
    hex_digest = F.sha1(value)
    groups = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, BASE32_HEX_ALPHABET, BASE32_ALPHABET)


def _read_header(stream: BinaryIO) -> bytes:
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            return bytes(header)
    raise MalformedArchiveError("A record's header does not end.")


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    if not content_length.isdecimal():
        raise MalformedArchiveError(
            f"A record has the Content-Length {content_length!r}."
        )
    chunks, remaining = [], int(content_length)
    while remaining and (chunk := stream.read(min(remaining, READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise MalformedArchiveError(f"The last record lacks {remaining} bytes.")
    return b"".join(chunks)
