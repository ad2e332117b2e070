"""Queries that run each corpus operator on a full table and return a compact, verifiable result.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from quotemill.llm.chosen_path import ChosenPathForest
from quotemill.llm.content_archive import archive_pages
from quotemill.llm.embedding_dedup import find_near_duplicate_vectors
from quotemill.llm.identifiers import PII_DETECTORS
from quotemill.llm.language import fit_language_model, identify_languages
from quotemill.llm.mixing import assign_cyclic_weights, plan_mix
from quotemill.llm.packing import chunk_documents, assign_chunks_to_sequences
from quotemill.llm.permutation_index import build_index
from quotemill.llm.sanitising import sanitise
from quotemill.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from quotemill.llm.text_dedup import SimilaritySettings, find_near_duplicate_groups
from quotemill.llm.token_shards import write_token_shards
from quotemill.llm.tokens import vocabulary_path
from quotemill.sources.tables import get_table_path
from quotemill.workspace import new_scratch_path

QUERY_EVERY = 50
FOLDS = 5
CLOSE_COPIES = SimilaritySettings(words=3, forest=ChosenPathForest(threshold=0.85))
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 8
PACKING_VOCABULARY = "word_bpe_49k.json"
SHARD_VOCABULARY = "byte_bpe_50k.json"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name)).select(*columns)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest embeddings by cosine similarity for each id divisible by 50."""
    vectors = _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return build_index(vectors).search(vectors.filter(col("vec_id") % QUERY_EVERY == 0))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC records and summarise the reconstructed records."""
    pages = _read_table(spark, data_dir, "pages", "page_id", "url", "html")
    return archive_pages(
        pages, output_dir or new_scratch_path(spark, "archive")
    ).captures()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a data mix 1.5 times the corpus size."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    mix = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its PII spans, and all spans to redact."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(_read_table(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        sha2(format_spans(filter_spans(*PII_DETECTORS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    chunks = chunk_documents(docs, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids", "text_hash")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards in two regions, and report their shard after adding a ninth.

    Assignment depends only on the id (``law`` is ``key``). The ninth shard starts a new region, so
    it is the only shard that rows move to.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(docs, "doc_id", build_uniform_layout(SHARDS))
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), build_uniform_layout(SHARDS + 1))
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards and read back each document's position and checksum."""
    shards = write_token_shards(
        _read_table(spark, data_dir, "documents", "doc_id", "text"),
        vocabulary_path(SHARD_VOCABULARY, tokenizer_dir),
        output_dir or new_scratch_path(spark, "token-shards"),
    )
    return shards.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", fold == 0)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count at cosine similarity >= 0.95 and connected component."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.85 on three-word shingles."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    return find_near_duplicate_groups(docs, CLOSE_COPIES)
