"""Write, normalise and read WARC web archives.

An archive compressed as a single gzip stream, as Spark and `gzip` write it, is not splittable.
`normalise_archives` decompresses it once and rewrites each record as a separate gzip member, with a
sidecar index of offsets. This gives any number of tasks random access to its records.

Tasks open archives through Arrow's file systems: shared mounts, HDFS, S3, GCS or Azure.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.columns import floor_div
from flowtally.llm.staging import (
    materialise,
    broadcast_stored_if_small,
    workspace,
    writing_step,
)
from flowtally.llm.warc_format import (
    READ_BYTES,
    RECORD_END,
    MalformedArchiveError,
    base32_sha1,
    read_records,
    format_record,
)
from flowtally.storage import make_folder

HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
SUMMARY_SCHEMA = "source string, archive string, n_records long, n_bytes long"
RECORD_SCHEMA = (
    "archive string, offset long, fields map<string, string>, payload binary"
)
SPLIT_BYTES = 2 << 20


def write_pages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to single-stream gzip archives.

    Payloads of at least `min_revisit_bytes` bytes are deduplicated: the page with the smallest id
    becomes a response record, and the rest become revisit records that reference it and have no
    payload. Rows that tie for the smallest id are all responses, and null ids sort last.

    A null html becomes an empty payload, and a null url becomes `about:blank`. Line breaks, tabs
    and spaces in a url are percent-encoded. Other columns are ignored. `folder` must not exist yet.
    Pages are never split across records, and empty input produces no records.
    """
    html = F.coalesce("html", F.lit(""))
    hashed_df = pages_df.select(
        "page_id", "url", html.alias("html"), base32_sha1(html).alias("digest")
    )
    with workspace(pages_df.sparkSession) as store:
        originals_df = store(
            hashed_df.where(F.octet_length("html") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        joined_df = hashed_df.join(
            broadcast_stored_if_small(originals_df), "digest", "left"
        )
        records_df = joined_df.select(_page_record(captured_at))
        with writing_step(pages_df.sparkSession):
            records_df.write.option("zlib.compress.level", "BEST_SPEED").text(
                folder, compression="gzip", lineSep=RECORD_END
            )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 1
) -> DataFrame:
    """Rewrite the gzip archives in a folder or glob to `target`, one gzip member per record.

    Returns one row per archive: `source`, `archive`, `n_records` and `n_bytes`. Headers and blocks
    are preserved byte for byte, and each task holds one record in memory at a time. An archive and
    its index are moved to their final paths only once complete, so a task or the whole call is safe
    to retry. An empty archive produces an empty output archive; a truncated, corrupt or non-WARC
    file raises MalformedArchiveError.
    """
    target = make_folder(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_archive(unquote(uri), target, level)]
                )

    files_df = spark.read.format("binaryFile").load(source).select("path")
    return materialise(files_df.mapInArrow(normalise_partition, SUMMARY_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: each record's location, id, type and url."""
    index_df = spark.read.schema(INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    index_dir = F.regexp_replace("_metadata.file_path", "[^/]+$", "")
    return index_df.withColumn("archive", F.concat(index_dir, "archive"))


def fetch_records(index_df: DataFrame) -> DataFrame:
    """Fetch the header `fields` and `payload` of the records referenced by `read_index` rows.

    Filter the index first to read a subset. Archives are partitioned into splits of SPLIT_BYTES.
    """
    # Set the partition count explicitly, or Spark would size tasks by the small index rather than
    # by the records.
    n_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_df.select("archive", "offset", "length")
        .repartition(n_partitions, "archive", floor_div(F.col("offset"), SPLIT_BYTES))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_fetch_record_batches, RECORD_SCHEMA)
    )


def describe_pages(records_df: DataFrame) -> DataFrame:
    """Return the page id, payload size and payload digest of each record from `write_pages`.

    Size and digest are computed from the bytes read back; a revisit inherits them from the response
    it `refers_to`.
    """
    fields = F.col("fields")
    stats_df = materialise(
        records_df.select(
            fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses_df = stats_df.where(~is_revisit).withColumnRenamed("page_id", "original")
    originals_df = materialise(responses_df.drop("record_type").distinct())
    return (
        stats_df.select("page_id", "record_type", "holder")
        .join(originals_df, "holder", "left")
        .withColumn("refers_to", F.when(is_revisit, F.col("original")))
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def _page_record(captured_at: str) -> Column:
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    block = F.concat(
        F.lit(HTTP_HEADER),
        F.octet_length("html").cast("string"),
        F.lit(RECORD_END),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    return format_record(fields, block)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = F.md5(F.concat_ws(":", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def _open_atomic_writer(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and move it to `path` on success."""
    file_system, final_path = _locate(path)
    temp_path = f"{final_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=READ_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, final_path)


def _normalise_archive(source: str, target: str, level: int) -> dict:
    # Include a hash of the full path, since files in different folders may share a name.
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    file_system, path = _locate(source)
    offset = n_records = 0
    with (
        file_system.open_input_stream(path, compression=None) as compressed_stream,
        _open_atomic_writer(f"{target}/{name}{INDEX_SUFFIX}") as index,
        _open_atomic_writer(f"{target}/{name}") as archive,
    ):
        try:
            for record in read_records(
                gzip.GzipFile(fileobj=compressed_stream, mode="rb")
            ):
                member = gzip.compress(record.to_bytes(), level, mtime=0)
                entry = {
                    "archive": quote(name),
                    "offset": offset,
                    "length": len(member),
                    "record_id": record.fields.get("warc-record-id"),
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                offset, n_records = offset + len(member), n_records + 1
        except (MalformedArchiveError, gzip.BadGzipFile, zlib.error, EOFError) as error:
            raise MalformedArchiveError(f"{source}: {error}") from error
    return {
        "source": source,
        "archive": f"{target}/{name}",
        "n_records": n_records,
        "n_bytes": offset,
    }


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    column_types = (
        pa.string(),
        pa.int64(),
        pa.map_(pa.string(), pa.string()),
        pa.binary(),
    )
    row_type = pa.struct(zip(("archive", "offset", "fields", "payload"), column_types))
    entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for uri, archive_entries in groupby(entries, itemgetter("archive")):
        file_system, path = _locate(unquote(uri))
        with file_system.open_input_file(path) as file:
            archive = io.BufferedReader(file, READ_BYTES)
            for entry in archive_entries:
                archive.seek(entry["offset"])
                member = zlib.decompress(
                    archive.read(entry["length"]), zlib.MAX_WBITS | 16
                )
                (record,) = read_records(io.BytesIO(member))
                rows.append((uri, entry["offset"], record.fields, record.payload))
                buffered_bytes += len(member)
                if buffered_bytes >= SPLIT_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
