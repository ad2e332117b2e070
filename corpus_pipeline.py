"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. All
but the last return exactly the ``documents`` columns; extra columns are dropped. Null and duplicate
handling is documented by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, size, when, xxhash64

from quotemill.llm.language import fit_language_model
from quotemill.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from quotemill.llm.packing import pack_documents
from quotemill.llm.queries import PACKING_VOCABULARY, SOURCE_WEIGHTS
from quotemill.llm.sanitising import sanitise
from quotemill.llm.text_dedup import drop_near_duplicates
from quotemill.llm.texts import word_count
from quotemill.llm.tokens import vocabulary_path
from quotemill.sources.folders import Folder
from quotemill.sources.store import ParquetTable
from quotemill.sources.tables import get_table_path
from quotemill.workspace import ScratchSpace, materialize, releasing_shuffles

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Prose in a trained language scores 2-4 bits per byte; random letters score 7 or more.
MAX_BITS_PER_BYTE = 6.0
MIN_LANGUAGE_SCORE = 0.9

_INPUT_DIGEST = "input_digest"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or no unambiguous match to a labelled language.

    Without any labels there is no training data, so every document containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.automata:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.predict(col("text"))
    is_confident = prediction["score"] >= MIN_LANGUAGE_SCORE
    return docs.filter(
        is_confident & (prediction["bits_per_byte"] <= MAX_BITS_PER_BYTE)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that disclose it. Documents with neither are left unchanged."""
    sanitised_df = sanitise(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(size("spans") > 0, length("sanitised")).otherwise(col("n_chars"))
    masked_df = sanitised_df.withColumns({"text": col("sanitised"), "n_chars": n_chars})
    return masked_df.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero, one or two times."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and position in a training sequence."""
    return pack_documents(docs, vocabulary_path(PACKING_VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    *upstream_stages, (name, final_stage) = STAGES
    with ScratchSpace(spark, "pipeline") as scratch, releasing_shuffles(spark):
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), name)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``output_dir`` under the stage name.

    A rerun resumes after the last completed stage. Checkpoints created from different input are
    rejected; this check costs one extra scan of the input.
    """
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    folder = Folder(spark, output_dir)
    checksum = _compute_checksum(docs)
    if not folder.has(_INPUT_DIGEST):
        folder.publish(_INPUT_DIGEST, checksum)
    elif folder.text(_INPUT_DIGEST) != checksum:
        raise ValueError(
            f"{output_dir} was begun on other documents; name a new folder."
        )
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            table = ParquetTable(spark, f"{output_dir}/{name}")
            docs = (
                table.read()
                if table.exists()
                else table.replace(stage(spark, docs, sf_dir))
            )
    return docs


def build_stage_report(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Return document and word counts by step, stage and source for a checkpointed run.

    Step 0 is the input. Incomplete stages are omitted, as is packing, which outputs no documents.
    """
    stage_outputs = {"input": spark.read.parquet(get_table_path(sf_dir, "documents"))}
    for name, _ in STAGES[:-1]:
        if (table := ParquetTable(spark, f"{output_dir}/{name}")).exists():
            stage_outputs[name] = table.read()
    num_words = word_count(col("text")).alias("words")
    count_dfs = (
        docs.select(
            lit(step).alias("step"), lit(name).alias("stage"), "source", num_words
        )
        for step, (name, docs) in enumerate(stage_outputs.items())
    )
    by_source = reduce(DataFrame.union, count_dfs).groupBy("step", "stage", "source")
    return by_source.agg(count("*").alias("documents"), F.sum("words").alias("words"))


def _compute_checksum(docs: DataFrame) -> str:
    """Return a checksum of the documents that is independent of row order."""
    return str(
        docs.select(F.sum(xxhash64(*DOCUMENT_COLUMNS).cast("decimal(28, 0)"))).first()[
            0
        ]
    )
