import base64
import gzip
import hashlib
import io
import json

import pytest
from pyspark.errors import PythonException

from flowtally.frames import create_small_dataframe
from flowtally.llm import warc
from flowtally.llm.warc_format import MalformedArchiveError, read_records
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_rows


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def round_trip(spark, directory, pages, **options):
    schema = "page_id long, url string, html string, digest int, original int"
    pages_df = create_small_dataframe(
        spark, ((*page, 7, 7) for page in pages), schema
    ).repartition(3)
    warc.write_pages(pages_df, str(directory / "whole"), **options)
    warc.normalise_archives(
        spark, str(directory / "whole"), str(directory / "seekable")
    )
    return warc.fetch_records(warc.read_index(spark, str(directory / "seekable")))


def test_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)) * 9000,
        make_warc_record(9, b"a record within a record"),
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    source = tmp_path / "as found"
    target = tmp_path / "100% seekable"
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (source / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (source / "nothing.warc.gz").write_bytes(gzip.compress(b""))
    for _ in range(2):
        summary_df = warc.normalise_archives(spark, str(source), str(target))
    assert sorted(row.n_records for row in summary_df.collect()) == [0, 3, 3]
    assert len(list(target.iterdir())) == 6

    (archive_path,) = target.glob("whole-*.warc.gz")
    compressed = archive_path.read_bytes()
    index_path = target / f"{archive_path.name}{warc.INDEX_SUFFIX}"
    entries = map(json.loads, index_path.read_text().splitlines())
    assert [
        gzip.decompress(compressed[e["offset"] :][: e["length"]]) for e in entries
    ] == records
    assert gzip.decompress(compressed) == b"".join(records)

    filtered_index_df = warc.read_index(spark, str(target)).where(
        "record_id = '<urn:test:2>'"
    )
    assert (
        collect_rows(warc.fetch_records(filtered_index_df).select("payload"))
        == [(blocks[2],)] * 2
    )


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        make_warc_record(1, b"abcdef")[:-7],
        b"WARC/1.1\r\nA: b",
        b"WARC/1.1\r\nContent-Length: -1\r\n\r\n",
    ],
)
def test_rejects_malformed_and_non_warc_content(content):
    with pytest.raises(MalformedArchiveError):
        list(read_records(io.BytesIO(content)))


def test_truncated_archive_raises_with_file_name_and_leaves_no_output(spark, tmp_path):
    # The gzip stream is truncated on purpose.
    (tmp_path / "torn.warc.gz").write_bytes(
        gzip.compress(make_warc_record(1, generate_text(1, 999).encode()))[:-99]
    )
    with pytest.raises(PythonException, match="torn.warc.gz"):
        warc.normalise_archives(
            spark, str(tmp_path / "torn.warc.gz"), str(tmp_path / "out")
        )
    assert list((tmp_path / "out").iterdir()) == []


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, min_revisit_bytes
):
    edge_case_html = "\r\n\r\nWARC/1.1\r\n\0é😀\r\n\r\n"
    cases = [
        (5, "http://a.example/x y\r\nWARC-Type: none", edge_case_html, 2),
        *[(2, "http://a.example/", edge_case_html, None)] * 2,
        (None, None, edge_case_html, 2),
        (2, "", generate_text(1, 300_000), None),
        (None, "http://b.example/", "alone", None),
        (6, None, None, None),
        (7, "http://c.example/", "", None if min_revisit_bytes else 6),
    ]
    pages = [case[:3] for case in cases]
    records_df = round_trip(spark, tmp_path, pages, min_revisit_bytes=min_revisit_bytes)
    expected_metadata, expected_payloads = [], []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected_metadata.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
        expected_payloads.append((b"" if original_id else payload,))
    assert_same_rows(collect_rows(warc.describe_pages(records_df)), expected_metadata)
    assert_same_rows(collect_rows(records_df.select("payload")), expected_payloads)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.describe_pages(round_trip(spark, tmp_path, [])).count() == 0
