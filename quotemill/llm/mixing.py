"""Mix data sources to target weights using Sainte-Lague apportionment.

The mix is a sequence of fixed-size blocks of words. Each block is allocated to the source with the
highest quotient ``target / (2 * allocated blocks + 1)``, and the sequence is split into shards, so
every shard has an integer quota per source and individually follows the weights. Words are selected
afterwards: a seeded shuffle of each source's documents is split into blocks, from which each shard
takes its quota. An exhausted source starts its next epoch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.llm.ordering import exclusive_running_sum, with_exclusive_running_sum
from quotemill.llm.texts import deduplicate_by_key, text_key, word_count
from quotemill.workspace import materialize

# Reduce the block size until the smallest target spans this many blocks, to bound rounding error.
_MIN_BLOCKS = 256

# Bin size, in words of a source's stream, for the range join between documents and quotas.
_CELL_WORDS = 1 << 16


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus's word count, capped at ``max_epochs``."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    shard_words: int = 1 << 26
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that describe a planned mix.

    ``documents``  per input row: doc_id, source, size, source_size, target, and words sampled.
    ``quotas``     shard, source, blocks, block_words.
    ``pieces``     the chunks each shard reads: shard, source, doc_id, epoch, first_word, words.
    ``copies``     per distinct document: its key, and words sampled rounded to whole copies.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    copies: DataFrame


def assign_cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(weight) for weight in weights]), index % len(weights))
    return docs_df.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs_df: DataFrame, weights_df: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan the mix of ``docs_df`` (doc_id, source, text) using ``weights_df`` (source, weight).

    Targets are proportional to the weights but capped at ``max_epochs`` times the source's size;
    the excess is redistributed to the other sources. A source's last block may end mid-document,
    making that its only partially sampled document.

    Null is treated as a regular source, and a source with no weight contributes nothing. Null and
    empty texts have size 0. Duplicate rows and rows with a null id count as separate documents.
    Other columns are ignored, and empty input produces an empty mix. The plan does not depend on
    partitioning.
    """
    doc_sizes_df = docs_df.select(
        "doc_id",
        _source_key(),
        text_key().alias("key"),
        word_count(col("text")).alias("size"),
        xxhash64(lit(settings.seed), "doc_id", "text").alias("draw"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes_df = materialize(doc_sizes_df, "mix-sizes")
    sources_df = materialize(
        _targets(doc_sizes_df, weights_df, settings), "mix-targets"
    )
    quotas_df = materialize(_compute_quotas(sources_df, settings), "mix-quotas")
    shuffled_df = with_exclusive_running_sum(
        doc_sizes_df, "start", col("size"), ["origin"], ["draw", "row"]
    )

    stream_ends_df = quotas_df.groupBy("origin").agg(
        F.max("stream_end").alias("stream_end")
    )
    # Materialize this side to get a plain join, in which Spark can split a skewed source.
    sources_df = materialize(
        sources_df.join(stream_ends_df, "origin", "left"), "mix-ends"
    )
    layout_df = shuffled_df.join(sources_df, "origin")
    remaining_words = zeroifnull("stream_end") - col("start")
    sampled_words = sum(
        greatest(
            least(remaining_words - epoch * col("source_size"), col("size")), lit(0)
        )
        for epoch in range(settings.max_epochs)
    )
    layout_df = layout_df.withColumn("taken", sampled_words)
    sampled_df = layout_df.filter(col("taken") > 0)
    num_copies = F.sum(F.round(col("taken") / col("size")).cast("long"))
    return MixPlan(
        layout_df.select(
            "doc_id", "origin.source", "size", "source_size", "target", "taken"
        ),
        quotas_df.select("shard", "origin.source", "blocks", "block_words"),
        _build_chunks(sampled_df, quotas_df, settings.max_epochs),
        sampled_df.groupBy(struct("key", "origin").alias("key")).agg(
            num_copies.alias("copies")
        ),
    )


def apply_mix(docs_df: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs_df`` unchanged, each repeated as many times as the plan specifies.

    Texts are never truncated: a partial copy is included if at least half of it is sampled.
    """
    deduplicated_df = deduplicate_by_key(
        docs_df, struct(text_key().alias("key"), _source_key())
    )
    return (
        deduplicated_df.join(plan.copies.filter(col("copies") > 0), "key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _source_key() -> Column:
    # Structs with null fields compare equal, which makes this a null-safe join key.
    return struct("source").alias("origin")


def _targets(
    doc_sizes_df: DataFrame, weights_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's target word count, returning origin, source_size and target."""
    weights_df = weights_df.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = (
        doc_sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights_df, "origin", "left")
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
        .withColumn("cap", col("source_size") * float(settings.max_epochs))
    )
    # Water-filling: sources saturate in order of cap / weight. Assuming all earlier ones are capped,
    # each gives a candidate level of remaining budget / remaining weight; the maximum is correct.
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "origin")
    remaining_budget = F.sum("source_size").over(
        global_window
    ) * settings.volume - exclusive_running_sum("cap", fill_window)
    remaining_weight = F.sum("weight").over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = zeroifnull(F.max("level").over(global_window))
    return sources_df.withColumn(
        "level", try_divide(remaining_budget, remaining_weight)
    ).select(
        "origin", "source_size", least("cap", level * col("weight")).alias("target")
    )


def _compute_quotas(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the block quota per shard and source, and its word range in the source's stream."""
    sources_df = sources_df.filter(col("target") > 0)
    # Sum as decimals so that the total does not depend on row order.
    total_words, min_target, num_sources = sources_df.select(
        F.sum(col("target").cast("decimal(28,6)")), F.min("target"), count("*")
    ).first()
    block_words = int(
        min(max((min_target or 0) // _MIN_BLOCKS, 1), settings.block_words)
    )
    num_blocks = round((total_words or 0) / block_words)
    blocks_per_shard = max(settings.shard_words // block_words, 1)
    shard_ids = sequence(lit(0), lit(max(num_blocks - 1, 0) // blocks_per_shard))
    source_shards_df = sources_df.withColumn("shard", explode(shard_ids)).withColumn(
        "house",
        least((col("shard").cast("long") + 1) * blocks_per_shard, lit(num_blocks)),
    )
    allocations_df = _apportion_sainte_lague(
        source_shards_df, float(total_words or 1), num_sources
    )
    # Cumulative allocations never decrease, so a shard's quota is the delta from the previous shard.
    previous_blocks = lag("seats", default=0).over(
        Window.partitionBy("origin").orderBy("shard")
    )
    stream_length = col("source_size") * settings.max_epochs
    return allocations_df.select(
        "shard",
        "origin",
        (col("seats") - previous_blocks).alias("blocks"),
        lit(block_words).alias("block_words"),
        least(previous_blocks * block_words, stream_length).alias("stream_start"),
        least(col("seats") * block_words, stream_length).alias("stream_end"),
    ).filter(col("blocks") > 0)


def _apportion_sainte_lague(
    source_shards_df: DataFrame, total_words: float, num_sources: int
) -> DataFrame:
    """Compute each source's allocation (``seats``) of all blocks up to a shard's end (``house``).

    Allocations are scaled shares rounded to the nearest integer, with an error of at most half a
    block per source. So all but about three blocks per source are known up front, and only those
    few are ranked by quotient, regardless of the total block count.
    """
    share = col("target") / total_words
    lower_bound = greatest(floor(share * (col("house") - num_sources / 2)), lit(0))
    upper_bound = ceil(share * (col("house") + num_sources / 2))
    candidates_df = source_shards_df.withColumn("certain", lower_bound).withColumn(
        "held", explode(sequence("certain", upper_bound))
    )
    shard_window = Window.partitionBy("shard")
    quotient = col("target") / (2 * col("held") + 1)
    guaranteed_blocks = F.sum(when(col("held") == col("certain"), col("certain"))).over(
        shard_window
    )
    rank = row_number().over(shard_window.orderBy(quotient.desc(), "origin"))
    return (
        candidates_df.withColumn("is_won", guaranteed_blocks + rank <= col("house"))
        .groupBy("shard", "origin", "source_size", "certain")
        .agg((col("certain") + count_if("is_won")).alias("seats"))
    )


def _build_chunks(
    sampled_df: DataFrame, quotas_df: DataFrame, max_epochs: int
) -> DataFrame:
    def to_bin(word_offset: Column) -> Column:
        return floor(word_offset / _CELL_WORDS)

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(to_bin(start), to_bin(end - 1)))

    start = col("start") + col("epoch") * col("source_size")
    end = start + col("size")
    doc_epochs_df = sampled_df.select(
        *("doc_id", "origin", "size", "source_size", "start"),
        explode(lit(list(range(max_epochs)))).alias("epoch"),
    ).withColumn("cell", explode_bins(start, end))
    quotas_df = quotas_df.withColumn(
        "cell", explode_bins(col("stream_start"), col("stream_end"))
    )
    overlap_start = greatest(start, col("stream_start"))
    overlap_end = least(end, col("stream_end"))
    return (
        doc_epochs_df.join(quotas_df, ["origin", "cell"])
        .filter((overlap_start < overlap_end) & (to_bin(overlap_start) == col("cell")))
        .select(
            *("shard", "origin.source", "doc_id", "epoch"),
            (overlap_start - start).alias("first_word"),
            (overlap_end - overlap_start).alias("words"),
        )
    )
