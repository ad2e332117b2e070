from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql.functions import concat, lit

from quotemill.llm.content_archive import archive_pages, archive_records
from quotemill.llm.warc import read_warc_files, write_warc_files
from tests.llm.corpora import EDGE_CASE_PAGES, read, collect_sorted_tuples


def record(
    block: bytes, content_type: bytes = b"application/http; msgtype=response"
) -> bytes:
    """Build a synthetic WARC record with the irregular header formatting that crawlers produce."""
    headers = b"warc-type:response\r\nX-Odd:  \xff \r\ncontent-type: " + content_type
    return b"WARC/1.0\r\n%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\n"
WARC_RECORDS = [
    record(b"software: none\r\n\r\nmore", b"application/warc-fields"),
    record(b"HTTP/1.1 200 OK\r\n\r\n" + BINARY_PAYLOAD),
    record(b"HTTP/1.0 404 Gone\r\nServer: x\r\n\r\n" + BINARY_PAYLOAD),
    record(b"HTTP/1.1 200 cut short"),
    record(b""),
]


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path
):
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, WARC_RECORDS)))
    records_df = read_warc_files(spark, str(tmp_path / "crawl.warc.gz"))
    archive = archive_records(
        records_df.withColumn("payload", lit(7)), str(tmp_path / "archive")
    )
    restored = collect_sorted_tuples(archive.records(), "position", "payload", "record")
    assert restored == [
        (position, 7, original) for position, original in enumerate(WARC_RECORDS)
    ]
    payloads = [b"", BINARY_PAYLOAD, b"software: none\r\n\r\nmore"]
    expected = [(payload, hashlib.sha256(payload).hexdigest()) for payload in payloads]
    assert (
        collect_sorted_tuples(archive.payloads, "payload", "payload_sha256") == expected
    )


@pytest.fixture(scope="module")
def odd_archive(spark, odd_corpus_dir, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "odd"
    return archive_pages(read(spark, odd_corpus_dir, "pages"), str(archive_dir))


def test_only_large_duplicates_become_revisit_records_referencing_last_page(
    odd_archive,
):
    captures_df = odd_archive.captures()
    assert collect_sorted_tuples(
        captures_df, "page_id", "record_type", "refers_to"
    ) == [
        *(
            (None, "revisit", 2),
            (1, "revisit", 2),
            (2, "response", None),
            (2, "revisit", 2),
        ),
        *((page_id, "response", None) for page_id in (3, 4, 5, 6)),
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES}
    for page_id, size, digest in collect_sorted_tuples(
        captures_df, "page_id", "payload_bytes", "payload_digest"
    ):
        assert (size, digest) == (
            len(payloads[page_id]),
            hashlib.sha1(payloads[page_id]).hexdigest(),
        )


def test_archived_pages_export_to_valid_warc_files(spark, odd_archive, tmp_path):
    output_dir = str(tmp_path / "warc files")
    files_df = write_warc_files(odd_archive.records(), output_dir, file_bytes=900)
    assert files_df.count() > 1
    expected = collect_sorted_tuples(odd_archive.records(), "record")
    assert (
        collect_sorted_tuples(read_warc_files(spark, output_dir), "record") == expected
    )
    with pytest.raises(FileExistsError):
        write_warc_files(odd_archive.records(), output_dir)


def test_corrupted_payload_raises(odd_archive, monkeypatch):
    corrupted_df = odd_archive.payloads.withColumn(
        "payload", concat("payload", lit(b"!"))
    )
    monkeypatch.setattr(odd_archive, "payloads", corrupted_df)
    with pytest.raises(Exception, match="missing or altered"):
        odd_archive.records().collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(WARC_RECORDS[1][:-9])
    with pytest.raises(Exception, match="does not end where it says"):
        read_warc_files(spark, str(tmp_path)).collect()
