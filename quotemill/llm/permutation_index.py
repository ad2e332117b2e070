"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Similar vectors have the same nearest pivots, in a similar order. Each vector is added to the
inverted files (posting lists) of its nearest pivots, along with each pivot's rank. A query reads
the posting lists of its own nearest pivots, ranks candidates by Spearman's footrule distance
between the two permutations, and reranks the top candidates by exact cosine similarity.

Like a full-text index, it is split into row segments, each with its own inverted files. Hot pivots
and heavily duplicated vectors therefore cause no task skew, and new rows are appended as new
segments.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from quotemill.llm.sampling import sample_distinct
from quotemill.llm.vectors import (
    has_valid_embedding,
    normalise_vectors,
    infer_dimension,
)
from quotemill.sources.folders import Folder
from quotemill.workspace import materialize, repartition_by_keys

# A vector's row index within its segment, and the pivot's rank in that vector's permutation.
_POSTING_DTYPE = np.dtype([("row", "<u2"), ("place", "u1")])
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_VECTOR_BATCH_SIZE = 64
_MANIFEST_FILE = "manifest.json"

# Minimum cosine distance from a pivot to the nearest earlier one, as a fraction of the median.
_MIN_PIVOT_GAP = 0.1


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters: ``pivots`` are sampled, and each vector stores its ``prefix`` nearest.

    In each segment, a query starts by reranking ``first_rerank`` candidates. The candidate count
    doubles until the new candidates no longer improve the results or the segment is exhausted.
    """

    pivots: int = 4096
    prefix: int = 96
    segment_rows: int = 8192
    first_rerank: int = 192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.prefix < 256 and 0 < self.segment_rows <= 1 << 15):
            raise ValueError(
                "A posting holds a prefix of up to 255, in segments of up to 32768."
            )


@dataclass(frozen=True)
class PermutationIndex:
    """A segmented permutation index.

    Holds ``vectors`` (segment, vec_id, embedding) and ``inverted_files`` (segment, pivot, postings).
    """

    settings: IndexSettings
    pivots: np.ndarray
    segments: int
    vectors: DataFrame
    inverted_files: DataFrame

    def search(self, queries: DataFrame, top_k: int = 5) -> DataFrame:
        """Find the ``top_k`` nearest neighbours of each row in ``queries`` (vec_id, embedding).

        Returns query_id, rank, vec_id and score (exact cosine similarity), with ties broken by the
        smaller id. A query never matches its own id. Queries are validated and deduplicated like
        indexed rows, and dropped queries return no results.
        """
        settings, pivots = self.settings, self.pivots
        queries = _deduplicate_by_id(queries, pivots.shape[1])
        queries = materialize(
            _with_permutations(queries, pivots, settings.prefix), "index-queries"
        )
        num_blocks = max(math.ceil(queries.count() / settings.segment_rows), 1)

        def search_segment(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
            return _search_segment(
                index_table, query_table, top_k, settings.first_rerank
            )

        index_df = self.vectors.unionByName(
            self.inverted_files, allowMissingColumns=True
        )
        index_df = index_df.withColumn("block", _explode_partition_ids(num_blocks))
        query_df = queries.withColumns(
            {
                "segment": _explode_partition_ids(self.segments),
                "block": _hash_partition_id(num_blocks),
            }
        )
        group_keys = ("segment", "block")
        candidates = (
            repartition_by_keys(index_df, *group_keys)
            .groupBy(*group_keys)
            .cogroup(repartition_by_keys(query_df, *group_keys).groupBy(*group_keys))
            .applyInArrow(search_segment, _NEIGHBOUR_SCHEMA)
        )
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(score_window)
        ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.filter(col("rank") <= top_k)

    def extended(self, df: DataFrame) -> PermutationIndex:
        """Return an index with ``df`` (vec_id, embedding) appended as segments, reusing the pivots.

        Rows are cleaned as in ``build_index``, and already indexed ids keep their existing vectors.
        An empty index has no pivots, so it is built from ``df`` instead.
        """
        if not len(self.pivots):
            return build_index(df, self.settings)
        new_vectors = _deduplicate_by_id(df, self.pivots.shape[1]).join(
            self.vectors, "vec_id", "anti"
        )
        new_vectors = materialize(new_vectors, "index-vectors")
        num_new_segments = math.ceil(new_vectors.count() / self.settings.segment_rows)
        if not num_new_segments:
            return self
        new_vectors = new_vectors.withColumn(
            "segment", self.segments + _hash_partition_id(num_new_segments)
        )
        posting_lists = _build_inverted_files(
            new_vectors, self.pivots, self.settings.prefix
        )
        return replace(
            self,
            segments=self.segments + num_new_segments,
            vectors=self.vectors.unionByName(new_vectors),
            inverted_files=self.inverted_files.unionByName(posting_lists),
        )

    def save(self, path: str) -> None:
        """Save the index to a new directory for ``load_index``. The manifest is written last."""
        self.vectors.write.parquet(f"{path}/vectors")
        self.inverted_files.write.parquet(f"{path}/inverted_files")
        manifest = {
            "settings": asdict(self.settings),
            "segments": self.segments,
            "shape": self.pivots.shape,
            "pivots": self.pivots.ravel().tolist(),
        }
        Folder(self.vectors.sparkSession, path).publish(
            _MANIFEST_FILE, json.dumps(manifest)
        )


def load_index(spark: SparkSession, path: str) -> PermutationIndex:
    """Load the index saved at ``path``. Raises FileNotFoundError if the save did not complete."""
    folder = Folder(spark, path)
    if not folder.has(_MANIFEST_FILE):
        raise FileNotFoundError(f"{path} holds no complete index.")
    manifest = json.loads(folder.text(_MANIFEST_FILE))
    return PermutationIndex(
        IndexSettings(**manifest["settings"]),
        np.reshape(manifest["pivots"], manifest["shape"]),
        manifest["segments"],
        spark.read.parquet(f"{path}/vectors"),
        spark.read.parquet(f"{path}/inverted_files"),
    )


def build_index(
    df: DataFrame, settings: IndexSettings = IndexSettings()
) -> PermutationIndex:
    """Build an index over ``df`` (vec_id, embedding), materialized in the shared directory.

    Drops rows with a null id, and vectors that are null, zero, non-finite or not of the inferred
    dimension. Duplicate ids keep their smallest vector. Other columns are ignored, and empty input
    gives an index that returns no results.
    """
    dimension, num_rows = infer_dimension(df)
    num_segments = max(math.ceil(num_rows / settings.segment_rows), 1)
    vectors = _deduplicate_by_id(df, dimension).withColumn(
        "segment", _hash_partition_id(num_segments)
    )
    vectors = materialize(vectors, "index-vectors")
    sample = sample_distinct(
        vectors, "embedding", settings.pivots, settings.seed
    ).toArrow()
    pivots = (
        _deduplicate_pivots(normalise_vectors(sample["embedding"]))
        if len(sample)
        else np.zeros((0, dimension))
    )
    posting_lists = _build_inverted_files(vectors, pivots, settings.prefix)
    return PermutationIndex(settings, pivots, num_segments, vectors, posting_lists)


def _build_inverted_files(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    """Build and materialize the inverted files for each segment of ``vectors``."""

    def invert_segment(segment: pa.Table) -> pa.Table:
        matrix = normalise_vectors(segment.sort_by("vec_id")["embedding"])
        posting_lists = inverted_files(
            nearest_pivots(matrix, pivots, prefix_length), len(pivots)
        )
        return pa.table(
            {
                "segment": pa.repeat(segment["segment"][0], len(pivots)),
                "pivot": np.arange(len(pivots)),
                "postings": posting_lists,
            }
        )

    by_segment = repartition_by_keys(vectors, "segment").groupBy("segment")
    postings_df = by_segment.applyInArrow(
        invert_segment, "segment bigint, pivot bigint, postings binary"
    )
    return materialize(postings_df, "index-files")


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each vector's ``prefix_length`` nearest pivots, nearest first."""
    prefix_length = min(prefix_length, len(pivots))
    permutations = []
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        distances = -vectors[start : start + _VECTOR_BATCH_SIZE] @ pivots.T
        nearest = np.argpartition(distances, prefix_length - 1)[:, :prefix_length]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
        permutations.append(np.take_along_axis(nearest, order, axis=1))
    return np.concatenate(permutations)


def inverted_files(permutations: np.ndarray, num_pivots: int) -> list[bytes]:
    """Return a serialised posting list per pivot, of the vectors whose permutation contains it."""
    postings = np.empty(permutations.size, _POSTING_DTYPE)
    pivot_order = np.argsort(permutations, axis=None, kind="stable")
    postings["row"], postings["place"] = np.divmod(pivot_order, permutations.shape[1])
    ends = np.cumsum(np.bincount(permutations.ravel(), minlength=num_pivots))
    return [posting_list.tobytes() for posting_list in np.split(postings, ends[:-1])]


def footrule_distance(
    posting_lists: list[bytes], num_rows: int, permutation: np.ndarray
) -> np.ndarray:
    """Return each row's Spearman footrule distance (summed rank differences) to ``permutation``.

    Pivots outside a prefix all take the next rank after it. Each row therefore starts at the
    maximum distance, and only the posting lists of the query's pivots can reduce it.
    """
    prefix_length = len(permutation)
    buffers = [posting_lists[pivot] for pivot in permutation.tolist()]
    postings = np.frombuffer(b"".join(buffers), _POSTING_DTYPE)
    query_ranks = np.repeat(
        np.arange(prefix_length),
        [len(buffer) // _POSTING_DTYPE.itemsize for buffer in buffers],
    )
    reductions = 2 * (prefix_length - np.maximum(query_ranks, postings["place"]))
    return (
        prefix_length * (prefix_length + 1)
        - np.bincount(postings["row"], reductions, num_rows)
    ).astype(np.uint16)


def _deduplicate_pivots(sample: np.ndarray) -> np.ndarray:
    """Drop near-duplicate pivots, since a cluster of them would fill entire permutations."""
    distances = np.array(
        [1 - (sample[:i] @ pivot).max(initial=-1) for i, pivot in enumerate(sample)]
    )
    return sample[distances >= _MIN_PIVOT_GAP * np.median(distances)]


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & has_valid_embedding(dimension))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    @arrow_udf("array<int>")
    def compute_permutations(embeddings: pa.Array) -> pa.Array:
        nearest = nearest_pivots(normalise_vectors(embeddings), pivots, prefix_length)
        return pa.array(list(nearest.astype(np.int32)))

    return vectors.withColumn("permutation", compute_permutations("embedding"))


def _search_segment(
    index_table: pa.Table, query_table: pa.Table, top_k: int, initial_rerank_size: int
) -> pa.Table:
    vector_table = index_table.filter(index_table["vec_id"].is_valid()).sort_by(
        "vec_id"
    )
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(vector_table) and len(query_table):
        ids = vector_table["vec_id"].to_numpy()
        vectors = normalise_vectors(vector_table["embedding"])
        posting_lists = (
            index_table.filter(index_table["pivot"].is_valid())
            .sort_by("pivot")["postings"]
            .to_pylist()
        )
        permutations = (
            pc.list_flatten(query_table["permutation"])
            .to_numpy()
            .reshape(len(query_table), -1)
        )
        for query_id, query, permutation in zip(
            query_table["vec_id"].to_pylist(),
            normalise_vectors(query_table["embedding"]),
            permutations,
            strict=True,
        ):
            candidates = np.argsort(
                footrule_distance(posting_lists, len(ids), permutation), kind="stable"
            )
            candidates = candidates[ids[candidates] != query_id]
            top_indices, scores = _rerank(
                vectors, query, candidates, top_k, initial_rerank_size
            )
            results["query_id"] += [query_id] * len(top_indices)
            results["vec_id"] += ids[top_indices].tolist()
            results["score"] += scores.tolist()
    column_types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table(results, pa.schema(column_types))


def _rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    top_k: int,
    initial_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k row indices and cosine scores, scoring batches until one adds no better row."""
    scores = np.zeros(0)
    while True:
        num_scored = len(scores)
        batch = candidates[num_scored : max(2 * num_scored, initial_size)]
        # Unlike a matrix product, this sum gives identical vectors exactly equal scores.
        scores = np.append(scores, (vectors[batch] * query).sum(axis=1))
        top_indices = np.lexsort((candidates[: len(scores)], -scores))[:top_k]
        if (top_indices < num_scored).all():
            return candidates[top_indices], scores[top_indices]
