from __future__ import annotations

import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, size

import corpus_pipeline
from quotemill.llm.identifiers import find_identifier_spans
from quotemill.llm.queries import PACKING_VOCABULARY
from quotemill.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    encode_document,
    read,
    collect_sorted_tuples,
    unpack_token_ids,
    split_words,
)

NOISE, DIGITS, NEAR_COPY = 9001, 9002, 9003


@pytest.fixture(scope="module")
def results(spark, tiny_dir):
    """Return the input (the sample plus three injected documents) and each stage's output."""
    docs = read(spark, tiny_dir)
    original = docs.filter("n_chars > 4000").orderBy("doc_id").first().text
    # Synthetic noise for the test.
    noise = "".join(random.Random(0).choices(string.ascii_letters, k=900))
    texts = {NOISE: noise, DIGITS: "12 34 56", NEAR_COPY: replace_words(original, 50)}
    injected_rows = [
        (doc_id, text, None, "src1", len(text)) for doc_id, text in texts.items()
    ]
    docs = docs.union(spark.createDataFrame(injected_rows, docs.schema))
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, tiny_dir), name)
    return stage_outputs


def collect_texts_by_id(docs) -> dict[int, str]:
    return dict(docs.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        docs.dtypes == results["input"].dtypes for docs in list(results.values())[:-1]
    )


def test_language_filter_rejects_only_noise_and_short_texts(results):
    before = collect_texts_by_id(results["input"])
    after = collect_texts_by_id(results["language"])
    rejected_ids = before.keys() - after.keys()
    assert rejected_ids >= {NOISE, DIGITS}
    assert all(len(before[doc_id]) < 40 for doc_id in rejected_ids - {NOISE})


def test_removes_exact_and_near_duplicates(results):
    after = collect_texts_by_id(results["near_duplicates"])
    assert NEAR_COPY in collect_texts_by_id(results["language"]).keys() - after.keys()
    assert len(set(after.values())) == len(after) > 160


def test_only_documents_with_identifiers_are_redacted(results):
    has_identifier = size(find_identifier_spans(col("text"))) > 0
    before = collect_texts_by_id(results["near_duplicates"])
    after = collect_texts_by_id(results["personal_data"])
    changed_ids = {doc_id for doc_id, text in before.items() if after[doc_id] != text}
    assert (
        changed_ids
        and changed_ids
        == collect_texts_by_id(results["near_duplicates"].filter(has_identifier)).keys()
    )
    assert (
        results["personal_data"]
        .filter(has_identifier | expr("n_chars <> len(text)"))
        .isEmpty()
    )


def test_packing_preserves_all_tokens_including_upsampled_documents(results):
    mixed_rows = results["mixing"].collect()
    assert set(Counter(row.doc_id for row in mixed_rows).values()) == {1, 2}
    expected = Counter(
        token
        for row in mixed_rows
        for token in encode_document(row.text, PACKING_VOCABULARY)
    )
    assert (
        Counter(
            t for row in results["packing"].collect() for t in unpack_token_ids(row.ids)
        )
        == expected
    )


@pytest.fixture(scope="module")
def odd_pieces(spark, odd_corpus_dir):
    return corpus_pipeline.run(spark, odd_corpus_dir)


def test_edge_case_documents_end_to_end(odd_pieces):
    chunks = odd_pieces.collect()
    assert {chunk.doc_id for chunk in chunks} == {None, 1, 6, 7}
    masked_text = EDGE_CASE_DOCUMENTS[8][1].replace("kim@example.org", "[EMAIL]")
    token_ids = [unpack_token_ids(chunk.ids) for chunk in chunks if chunk.doc_id == 7]
    assert token_ids == [encode_document(masked_text, PACKING_VOCABULARY)] * 2


def test_failed_run_resumes_from_checkpoint(
    spark, odd_corpus_dir, empty_corpus_dir, odd_pieces, tmp_path, monkeypatch
):
    def fail_stage(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    stages = corpus_pipeline.STAGES
    checkpoint_dir = f"{tmp_path}/corpus"
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, odd_corpus_dir, checkpoint_dir)
    report_df = corpus_pipeline.build_stage_report(
        spark, odd_corpus_dir, checkpoint_dir
    )
    totals = (
        report_df.groupBy("step", "stage")
        .sum("documents", "words")
        .orderBy("step")
        .collect()
    )
    assert [row[1:3] for row in totals] == [
        ("input", 11),
        ("language", 7),
        ("near_duplicates", 5),
    ]
    assert totals[0][3] == sum(len(split_words(row[1])) for row in EDGE_CASE_DOCUMENTS)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    resumed_df = corpus_pipeline.run_with_checkpoints(
        spark, odd_corpus_dir, checkpoint_dir
    )
    columns = ("doc_id", "piece", "start", "ids")
    assert collect_sorted_tuples(resumed_df, *columns) == collect_sorted_tuples(
        odd_pieces, *columns
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run_with_checkpoints(spark, empty_corpus_dir, checkpoint_dir)


def test_empty_corpus_produces_no_chunks(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_language_filter_without_labels_keeps_all_texts_with_letters(
    spark, odd_corpus_dir
):
    docs = read(spark, odd_corpus_dir).withColumn("lang", lit(None).cast("string"))
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, odd_corpus_dir).count() == 7
    )
