"""Store a tokenized corpus as shard files, each containing one compressed wavelet matrix.

A folder contains ``shards/*.wvm`` and a Parquet ``manifest``, which is written last. Reading the
shards in filename order yields the documents in id order.

All numbers in a shard are little-endian. It begins with ``MAGIC``, the CRC-32 of everything after
that checksum, the number of sections (both uint32) and their sizes in bytes (uint64). The sections
are the document ids (int64), their null mask (one byte per id), the documents' token offsets within
the shard (int64), and then the output of ``WaveletMatrix.sections``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from quotemill.llm.batches import split_bytes, sizes_to_offsets, split_batches
from quotemill.llm.files import read_file_bytes, publish, resolve_new_folder_uri
from quotemill.llm.ordering import with_exclusive_running_sum
from quotemill.llm.tokens import ENCODE_BATCH_BYTES, get_encoder, broadcast_vocabulary
from quotemill.llm.wavelet import WaveletMatrix
from quotemill.sources.folders import Folder
from quotemill.workspace import ScratchSpace, get_parallelism

MAGIC = b"QMWAVE01"
SHARD_TOKENS = 1 << 20

_HEADER_FORMAT = "<8sI"
_SHARD_STATS_SCHEMA = "file string, documents bigint, tokens bigint, bytes bigint"


@dataclass(frozen=True)
class Shard:
    """A single shard file. Document ``i`` spans ``[offsets[i], offsets[i + 1])`` in the matrix."""

    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
            self.offsets.astype("<i8").tobytes(),
            *self.matrix.sections(),
        ]
        sizes = struct.pack(f"<I{len(sections)}Q", len(sections), *map(len, sections))
        body = b"".join([sizes, *sections])
        return struct.pack(_HEADER_FORMAT, MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize a shard after validating its magic bytes and checksum."""
        body = memoryview(content)[struct.calcsize(_HEADER_FORMAT) :]
        if not content.startswith(struct.pack(_HEADER_FORMAT, MAGIC, zlib.crc32(body))):
            raise ValueError("This is not a token shard, or it is damaged.")
        (count,) = struct.unpack_from("<I", body)
        boundaries = (
            4 + 8 * count + sizes_to_offsets(struct.unpack_from(f"<{count}Q", body, 4))
        )
        ids, is_null, offsets, *rest = (
            body[start:end] for start, end in pairwise(boundaries)
        )
        return cls(
            pa.array(
                np.frombuffer(ids, "<i8").copy(), mask=np.frombuffer(is_null, bool)
            ),
            np.frombuffer(offsets, "<i8").copy(),
            WaveletMatrix.from_sections(rest),
        )


class TokenShards:
    """Reader for a folder of shards. Positions are 0-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder).address()
        reader = spark.read.schema(f"{_SHARD_STATS_SCHEMA}, start bigint")
        self.manifest = reader.parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return doc_id, start, n_tokens and ``ids`` (packed little-endian uint32) per document."""

        def decode(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": split_bytes(shard.matrix.decode(), shard.offsets),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._ask(self.manifest, decode, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token`` in ``[start, end)``, reading only matching shards."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.matrix))
            )
            return {
                "position": shard_start + positions,
                "token": shard.matrix.access(positions).astype(int),
            }

        overlaps = (col("start") < end) & (col("start") + col("tokens") > start)
        return self._ask(
            self.manifest.filter(overlaps), read_range, "position bigint, token bigint"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus frequency of each of ``tokens`` as ``token`` and ``count``."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard, shard_start: int) -> dict:
            counts = np.fromiter(map(shard.matrix.count, unique_tokens), np.int64)
            return {"token": unique_tokens, "count": counts}

        per_shard = self._ask(self.manifest, count_tokens, "token bigint, count bigint")
        return per_shard.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of ``token``, with its ``doc_id`` and in-document ``offset``."""

        def locate(shard: Shard, shard_start: int) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return self._ask(
            self.manifest, locate, "position bigint, doc_id bigint, offset bigint"
        )

    def _ask(
        self, shards: DataFrame, query: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        folder = self._folder

        def run_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.from_bytes(
                        read_file_bytes(f"{folder}/shards/{entry['file']}")
                    )
                    yield pa.record_batch(query(shard, entry["start"]))

        return shards.repartition(get_parallelism(shards.sparkSession)).mapInArrow(
            run_query, schema
        )


def write_token_shards(
    docs: DataFrame, vocabulary_file: str, folder: str, shard_tokens: int = SHARD_TOKENS
) -> TokenShards:
    """Tokenize ``docs`` (doc_id, text) into a new ``folder`` accessible to all executors.

    A shard is flushed once it reaches ``shard_tokens``; documents are never split across shards.
    Every document ends with token id 0, the only token for a null or empty text. All rows are
    stored: null ids sort first, and rows with the same id are adjacent in a deterministic order.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder_uri = resolve_new_folder_uri(spark, folder)
    vocabulary = broadcast_vocabulary(spark, vocabulary_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(
            _build_shards(batches, vocabulary, shard_tokens)
        ):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:08d}.wvm"
            content = shard.to_bytes()
            publish(f"{folder_uri}/shards/{name}", content)
            entry = {
                "file": name,
                "documents": len(shard.doc_ids),
                "tokens": len(shard.matrix),
            }
            yield pa.RecordBatch.from_pylist([entry | {"bytes": len(content)}])

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(get_parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with ScratchSpace(spark, "token-shards") as scratch:
        shard_stats = scratch.table(
            sorted_docs.mapInArrow(write_partition, _SHARD_STATS_SCHEMA)
        )
        manifest = with_exclusive_running_sum(
            shard_stats, "start", col("tokens"), [], ["file"]
        )
        manifest.write.parquet(f"{folder_uri}/manifest")
    return TokenShards(spark, folder_uri)


def _build_shards(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Shard:
        doc_ids, sizes, ids = zip(*chunks, strict=True)
        matrix = WaveletMatrix.of(np.concatenate(ids))
        return Shard(
            pa.concat_arrays(doc_ids), sizes_to_offsets(np.concatenate(sizes)), matrix
        )

    chunks, remaining = [], shard_tokens
    for batch in split_batches(batches, ENCODE_BATCH_BYTES):
        ids, offsets = get_encoder(vocabulary).encode(batch["text"])
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            bounds = offsets[start : end + 1]
            chunks.append(
                (
                    batch["doc_id"][start:end],
                    np.diff(bounds),
                    ids[bounds[0] : bounds[-1]],
                )
            )
            start = end
            remaining = remaining - (bounds[-1] - bounds[0])
            if remaining <= 0:
                yield build_shard(chunks)
                chunks, remaining = [], shard_tokens
    if chunks:
        yield build_shard(chunks)
