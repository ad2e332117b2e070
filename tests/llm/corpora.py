"""Synthetic test texts and vectors, and plain Python reference implementations."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from quotemill.llm.tokens import vocabulary_path

# Names that collide with columns created by the operators.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "size",
        "rank",
        "member",
        "spans",
        "sanitised",
        "score",
        "shard",
        "slot",
    ),
    *(
        "weight",
        "length",
        "offset",
        "payload",
        "segment",
        "block",
        "term",
        "doc",
        "_range",
    ),
)


def generate_text(seed: int, num_words: int, alphabet: str = "aeinrstlod") -> str:
    """Generate random words, so that texts with different seeds share almost no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at ``positions`` with ``mark`` followed by the word index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def encode_document(text: str | None, vocabulary: str) -> list[int]:
    """Encode a document directly with the tokenizer and append the end-of-document id 0."""
    return [*tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels[labels == high] = low
    return labels.tolist()


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Create a DataFrame of texts and any extra columns, with ``doc_id`` starting at 0."""
    table = {
        "doc_id": np.arange(len(texts)),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(table))


def embeddings(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """Create a DataFrame with one embedding per matrix row and ``vec_id`` starting at 0."""
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    return spark.createDataFrame(table)


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 120), "en", "a"),
    (1, generate_text(1, 120), "en", "a"),
    (1, generate_text(2, 90), "en", "b"),
    (2, replace_words(generate_text(1, 120), 60), None, "b"),
    (3, None, "en", None),
    (4, "", None, "a"),
    (5, " \t\n", "de", "a"),
    (6, generate_text(3, 30_000, "uschzkwbgü"), "de", None),
    (7, f"{generate_text(4, 40)} 😀 kim@example.org {generate_text(5, 40)}", "en", "c"),
    (None, generate_text(6, 70), "en", "c"),
    (None, None, None, None),
]

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0, 0.0]),
    (0, [1.0, 0.0, 0.0]),
    (1, [2.0, 0.0, 0.0]),
    (2, [0.0, 1.0, 0.0]),
    (3, [0.0, 0.0, 0.0]),
    (4, [1.0, None, 0.0]),
    (5, [math.nan, 0.0, 1.0]),
    (6, [-math.inf, 0.0, 1.0]),
    (7, [1.0, 0.0]),
    (8, []),
    (50, None),
    (None, [1.0, 0.01, 0.0]),
]

EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "é" * 500),
    (2, None, "é" * 500),
    (2, None, "é" * 500),
    (None, "http://example.org/b\r\nWARC-Type: revisit", "é" * 500),
    (3, "http://example.org/c", "x" * 999),
    (4, "http://example.org/d\r\n\r\n", "x" * 999),
    (5, "", None),
    (6, "http://example.org/e", "\r\n\r\nWARC/1.1\r\nPage-ID: 9\r\n\r\n" * 9000),
]


def make_edge_case_tables() -> dict[str, pa.Table]:
    def build_table(rows: list[tuple], *column_names: str) -> pa.Table:
        columns = dict(
            zip(column_names, map(list, zip(*rows, strict=True)), strict=True)
        )
        return pa.table(
            columns | {name: ["extra"] * len(rows) for name in CONFLICTING_COLUMN_NAMES}
        )

    doc_rows = [
        (*row, None if row[1] is None else len(row[1])) for row in EDGE_CASE_DOCUMENTS
    ]
    return {
        "documents": build_table(
            doc_rows, "doc_id", "text", "lang", "source", "n_chars"
        ),
        "embeddings": build_table(EDGE_CASE_VECTORS, "vec_id", "embedding"),
        "pages": build_table(EDGE_CASE_PAGES, "page_id", "url", "html"),
    }


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples in ascending order, with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
