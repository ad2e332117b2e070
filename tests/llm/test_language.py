from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.batches import texts_to_bytes
from quotemill.llm.language import (
    fit_language_model,
    identify_languages,
    load_language_model,
)
from quotemill.llm.queries import document_languages
from quotemill.llm.suffix_automaton import CHUNK_BYTES, TextChunks, SuffixAutomaton
from tests.llm.corpora import documents, generate_text, read, collect_sorted_tuples


def count_greedy_phrases(text: str, sample: str) -> int:
    phrase_count, phrase = 0, ""
    for i, character in enumerate(text):
        if i % CHUNK_BYTES == 0 or phrase + character not in sample:
            phrase_count, phrase = phrase_count + 1, ""
        phrase += character
    return phrase_count


@settings(max_examples=60, deadline=None)
@given(st.text("abc", max_size=200), st.lists(st.text("abcd", max_size=60), max_size=5))
def test_automaton_phrase_counts_match_greedy_longest_match_parsing(sample, texts):
    texts = [*texts, sample, "".join(random.Random(0).choices("abc", k=1100))]
    counts = SuffixAutomaton(sample.encode()).count_phrases(
        TextChunks(*texts_to_bytes(pa.array(texts)))
    )
    assert counts.tolist() == [count_greedy_phrases(text, sample) for text in texts]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = (
        document_languages(spark, sample_dir)
        .join(read(spark, sample_dir), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions["held_out"]]
    assert 0.15 < len(held_out) / len(predictions) < 0.25
    assert (held_out["lang"] == held_out["lang_pred"]).mean() >= 0.98
    assert predictions["score"].between(0, 1).all()


def test_prediction_uses_full_text_and_handles_class_imbalance(spark):
    texts = [generate_text(seed, 100) for seed in range(60)] + [
        generate_text(60, 100, "абвгдежзик")
    ]
    model = fit_language_model(
        documents(spark, texts, lang=["latin"] * 60 + ["cyrillic"])
    )
    mixed_text = (
        f"{generate_text(61, 2000)} {generate_text(62, 9000, 'абвгдежзик').upper()}"
    )
    result_df = identify_languages(documents(spark, [mixed_text, "12 + 3 = 😀"]), model)
    assert collect_sorted_tuples(result_df, "doc_id", "lang_pred", "score") == [
        (0, "cyrillic", 1.0),
        (1, "und", 0.0),
    ]


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(spark, ["same text"] * 2, lang=["b", "a"])
    result_df = identify_languages(docs, fit_language_model(docs))
    assert collect_sorted_tuples(result_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_labels_all_edge_case_rows(spark, odd_corpus_dir):
    docs = read(spark, odd_corpus_dir)
    assert collect_sorted_tuples(
        identify_languages(docs, fit_language_model(docs)), "doc_id", "lang_pred"
    ) == [
        *((None, "en"), (None, "und"), (1, "en"), (1, "en"), (1, "en"), (2, "en")),
        *((3, "und"), (4, "und"), (5, "und"), (6, "de"), (7, "en")),
    ]


@pytest.mark.parametrize("labelled", ["true", "false"], ids=["two languages", "none"])
def test_save_and_load_preserve_predictions(spark, odd_corpus_dir, tmp_path, labelled):
    docs = read(spark, odd_corpus_dir)
    fitted_model = fit_language_model(docs.where(labelled))
    fitted_model.save(spark, f"{tmp_path}/model")
    before, after = (
        collect_sorted_tuples(
            identify_languages(docs, model),
            "doc_id",
            "lang_pred",
            "score",
            "bits_per_byte",
        )
        for model in (fitted_model, load_language_model(spark, f"{tmp_path}/model"))
    )
    assert after == before


def test_rejects_oversized_training_sample(spark):
    docs = documents(spark, ["one", "two"], lang=["a", "b"])
    with pytest.raises(ValueError, match="fewer or shorter"):
        fit_language_model(docs, passage_characters=16 << 20)
