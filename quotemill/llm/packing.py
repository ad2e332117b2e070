"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Chunks of equal length are interchangeable, so bin packing is planned on the length histogram,
which has at most ``capacity`` rows. Each chunk is then assigned by its rank within its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from quotemill.llm.batches import split_bytes, expand_ranges, split_batches
from quotemill.llm.complements import PackingPattern, plan_bins
from quotemill.llm.ordering import with_exclusive_running_sum
from quotemill.llm.texts import deduplicate_by_key, text_key
from quotemill.llm.tokens import ENCODE_BATCH_BYTES, get_encoder, broadcast_vocabulary
from quotemill.workspace import ScratchSpace, create_small_df

SEQUENCE_TOKENS = 2048

_CHUNK_SCHEMA = "doc_id bigint, text_hash bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, pieces bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


def chunk_documents(
    docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and split each document every ``capacity`` tokens.

    Returns doc_id, text_hash, piece, start, length and ``ids`` (token ids as little-endian uint32).
    Every document ends with token id 0, which is the only token for null or empty text. Duplicate
    rows and rows with a null id are treated as separate documents. Other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BATCH_BYTES):
            token_ids, doc_offsets = get_encoder(vocabulary).encode(batch["text"])
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "text_hash": batch["text_hash"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": split_bytes(token_ids, chunk_offsets),
                }
            )

    return (
        docs.withColumn("key", text_key())
        .select("key.*", "text")
        .mapInArrow(chunk_batches, _CHUNK_SCHEMA)
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks`` (doc_id, piece, length, and any others).

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Every row gets
    a unique position, with ties broken by id. Existing output columns are overwritten, and empty
    input gives empty output. Raises ValueError if a length is not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    with ScratchSpace(spark, "packing") as scratch:
        staged_df = scratch.table(
            chunks.drop("sequence_id", "offset").select(
                *("length", "doc_id", "piece"),
                struct("*").alias("row"),
                monotonically_increasing_id().alias("copy"),
            )
        )
        if not staged_df.filter(~zeroifnull("length").between(1, capacity)).isEmpty():
            raise ValueError(f"Every piece must hold between 1 and {capacity} tokens.")
        histogram = dict(staged_df.groupBy("length").count().collect())
        ranked_df = with_exclusive_running_sum(
            staged_df, "rank", lit(1), ["length"], ["doc_id", "piece", "copy"]
        )
    # Safe to broadcast: capacity bounds the number of patterns and runs, regardless of chunk count.
    slots = broadcast(
        create_small_df(
            spark, _iter_slots(plan_bins(histogram, capacity)), _SLOT_SCHEMA
        )
    )
    return (
        ranked_df.join(slots, "length")
        .withColumn("turn", col("rank") - col("first_rank"))
        .filter("turn >= 0 AND turn < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + turn DIV per_sequence AS sequence_id",
            "first_offset + turn % per_sequence * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Chunk ``docs`` and return each chunk with its token ids, ``sequence_id`` and ``offset``.

    Token ids are larger than the source text, so chunks are assigned without them. The ids are then
    recomputed and joined back, which shuffles them once and avoids storing them in between.
    """
    chunks = chunk_documents(docs, vocabulary_file, capacity)
    join_key = struct("doc_id", "text_hash", "piece")
    assigned_df = assign_chunks_to_sequences(chunks.drop("ids"), capacity)
    positions = assigned_df.select(join_key.alias("key"), "sequence_id", "offset")
    return (
        deduplicate_by_key(chunks, join_key)
        .join(positions, "key")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its length, token ids, and each chunk's doc_id and offset."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row per pattern run, mapping a range of chunk ranks to positions."""
    assigned_counts = Counter()
    first_sequence = 0
    for runs, num_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            yield length, assigned_counts[
                length
            ], per_sequence * num_sequences, per_sequence, first_sequence, offset
            assigned_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
