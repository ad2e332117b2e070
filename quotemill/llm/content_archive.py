"""A content-addressed archive of WARC records.

An archive is a folder with two Parquet tables. ``payloads`` holds deduplicated payloads, keyed by
SHA-256. ``headers`` holds every record's exact header bytes and payload digest. It is written last,
so its presence marks the archive as complete. Joining the two reconstructs the original records.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    sha1,
    sha2,
    struct,
    when,
)

from quotemill.llm.warc import (
    build_header_block,
    join_record,
    split_record,
    extract_warc_field,
)
from quotemill.workspace import ScratchSpace, materialize, releasing_shuffles

# Below this size a revisit record saves no space, because its header is longer.
MIN_REVISIT_BYTES = 1000

# The WARC 1.1 profile URI for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ContentArchive:
    """Reader for a content-addressed archive stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.headers = spark.read.parquet(f"{folder}/headers")
        self.payloads = spark.read.parquet(f"{folder}/payloads")

    def records(self) -> DataFrame:
        """Reconstruct each original ``record`` byte for byte, along with its metadata columns.

        Payload checksums are verified on read. A missing or corrupted payload fails the job.
        """
        error_message = concat(
            lit("A payload is missing or altered: "), col("payload_sha256")
        )
        is_intact = _content_hash(col("payload")) == col("payload_sha256")
        payload = when(is_intact, col("payload")).otherwise(raise_error(error_message))
        return self.headers.join(self.payloads, "payload_sha256", "left").select(
            *(["beside.*"] if "beside" in self.headers.columns else []),
            join_record(col("header"), payload).alias("record"),
        )

    def captures(self) -> DataFrame:
        """Return page_id, payload_bytes, payload_digest (SHA-1), record_type and refers_to.

        Each row is parsed from one reconstructed record. A revisit takes its size and digest from
        the response it references, and has that response's page id as ``refers_to``.
        """
        header, payload = split_record(col("record"))
        parts_df = self.records().select(
            header.alias("header"), payload.alias("payload")
        )
        header = col("header")
        parsed_df = parts_df.select(
            extract_warc_field(header, "Page-ID").cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            extract_warc_field(header, "WARC-Type").alias("record_type"),
            extract_warc_field(header, "WARC-Record-ID").alias("record_id"),
            extract_warc_field(header, "WARC-Refers-To").alias("original"),
        )
        parsed_df = materialize(parsed_df, "captures")
        is_revisit = col("record_type").eqNullSafe("revisit")
        non_revisits_df = parsed_df.filter(~is_revisit)
        originals_df = non_revisits_df.selectExpr(
            "record_id AS original",
            "page_id AS refers_to",
            "payload_bytes",
            "payload_digest",
        )
        revisits_df = parsed_df.filter(is_revisit).drop(
            "payload_bytes", "payload_digest"
        )
        return non_revisits_df.unionByName(
            revisits_df.join(originals_df, "original", "left"), allowMissingColumns=True
        ).drop("record_id", "original")


def archive_records(records_df: DataFrame, folder: str) -> ContentArchive:
    """Write the WARC records in the binary column ``record`` to a new archive at ``folder``.

    All other columns, regardless of name, are stored with the headers. Null records are dropped.
    """
    records_df = records_df.filter(col("record").isNotNull())
    header, payload = split_record(col("record"))
    metadata_cols = [
        f"`{name.replace('`', '``')}`" for name in records_df.drop("record").columns
    ]
    headers_df = records_df.select(
        header.alias("header"),
        _content_hash(payload).alias("payload_sha256"),
        *([struct(*metadata_cols).alias("beside")] if metadata_cols else []),
    )
    return _write_archive(
        headers_df, records_df.select(payload.alias("payload")), folder
    )


def archive_pages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> ContentArchive:
    """Write one WARC record per row of ``pages_df`` (page_id, url, html) to a new ``folder``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id becomes a response and the rest become revisits. Smaller pages are all responses, but their
    payloads are still deduplicated.

    Null html becomes an empty payload, and a null URL becomes ``about:blank``. Null ids rank lowest.
    Duplicate rows each get a record; only one is a response if they meet the size threshold.
    Other columns are ignored, and empty input produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    with ScratchSpace(pages_df.sparkSession, "pages") as scratch:
        # Build headers from this narrow projection so that payloads are shuffled only once.
        digests_df = pages_df.select(
            *("page_id", "url"),
            format_string("<urn:uuid:%s>", expr("uuid()")).alias("record_id"),
            length(payload).alias("size"),
            sha1(payload).alias("sha1"),
            _content_hash(payload).alias("sha256"),
        )
        digests_df = scratch.table(digests_df)
        originals_df = scratch.table(
            digests_df.filter(col("size") >= min_revisit_bytes)
            .groupBy("sha256")
            .agg(
                F.max(struct("page_id", "record_id")).alias("last"),
                count("*").alias("pages"),
            )
            .filter(col("pages") > 1)
            .select("sha256", col("last.record_id").alias("original"))
        )
        is_revisit = col("original") != col("record_id")
        empty_payload = lit(b"").alias("payload")
        payload_hash = when(is_revisit, _content_hash(empty_payload)).otherwise(
            col("sha256")
        )
        headers_df = digests_df.join(originals_df, "sha256", "left").select(
            _build_page_header(
                is_revisit, captured_at or datetime.now(timezone.utc)
            ).alias("header"),
            payload_hash.alias("payload_sha256"),
        )
        payloads_df = pages_df.select(payload).union(originals_df.select(empty_payload))
        return _write_archive(headers_df, payloads_df, folder)


def _content_hash(payload: Column) -> Column:
    return sha2(payload, 256)


def _write_archive(
    headers_df: DataFrame, payloads_df: DataFrame, folder: str
) -> ContentArchive:
    spark = headers_df.sparkSession
    # Deduplicate on the payload bytes, not just the digest.
    hashed_df = payloads_df.select(
        _content_hash(col("payload")).alias("payload_sha256"), "payload"
    )
    with releasing_shuffles(spark):
        hashed_df.distinct().write.parquet(f"{folder}/payloads", compression="zstd")
    hash_counts_df = (
        spark.read.parquet(f"{folder}/payloads").groupBy("payload_sha256").count()
    )
    if not hash_counts_df.filter(col("count") > 1).isEmpty():
        raise RuntimeError("Different payloads have the same SHA-256.")
    headers_df.write.parquet(f"{folder}/headers", compression="zstd")
    return ContentArchive(spark, folder)


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    # Percent-encode whitespace: a line break in the URL would allow header injection.
    url = coalesce("url", lit("about:blank"))
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    warc_header = build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": concat(lit("sha1:"), col("sha1")),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original")),
            "Page-ID": col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return concat(warc_header, http_header).cast("binary")
