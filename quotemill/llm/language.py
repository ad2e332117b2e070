"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's labelled sample. Encoding a
phrase takes about ``log2(sample size)`` bits, so the total bits per byte estimate the text's
cross-entropy under that language, regardless of sample size. The language with the lowest estimate
is predicted.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from quotemill.llm.batches import texts_to_bytes, slice_texts
from quotemill.llm.sampling import sample_distinct
from quotemill.llm.suffix_automaton import TextChunks, SuffixAutomaton
from quotemill.workspace import create_small_df

UNDETERMINED = "und"

# The model is shipped to every task and uses up to 27 bytes per byte of sample text.
MAX_SAMPLE_CHARACTERS = 16 << 20

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"
_SAMPLE_SCHEMA = "lang string, sample binary"
_BATCH_BYTES = 8 << 20

# Map digits, punctuation and other non-letter ASCII to spaces, as they carry little language signal.
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one suffix automaton per language sample, ordered by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for each full text.

        The score is the predicted language's ``2 ** -bits``, normalised over all languages; ties
        are broken by language name. Text that is null or has no letters gets ``und``, score 0 and
        null entropy, as does every text if the model has no languages.
        """

        def predict(texts: pa.Array) -> pa.Array:
            predictions = [
                self._predict(texts[batch])
                for batch in slice_texts(texts, _BATCH_BYTES)
            ]
            return pa.concat_arrays(predictions or [self._predict(texts)])

        return arrow_udf(predict, _PREDICTION_SCHEMA)(text)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the language samples as Parquet to a new ``folder``, for ``load_language_model``."""
        samples = [
            (language, automaton.text) for language, automaton in self.automata.items()
        ]
        create_small_df(spark, samples, _SAMPLE_SCHEMA).coalesce(1).write.parquet(
            folder
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = _normalise_texts(texts)
        chunks = TextChunks(data, offsets)
        # A phrase is encoded as a position in the sample or as one of 256 literal bytes.
        costs = [
            a.count_phrases(chunks) * np.log2(a.size + 256)
            for a in self.automata.values()
        ]
        bits = np.array(costs or [np.zeros(len(texts))])
        min_bits = bits.min(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(costs)
        labels = pa.array([*self.automata, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [
                labels.take(
                    np.where(is_classifiable, bits.argmin(axis=0), len(labels) - 1)
                ),
                pa.array(is_classifiable / np.exp2(min_bits - bits).sum(axis=0)),
                pa.array(
                    min_bits / np.maximum(np.diff(offsets), 1), mask=~is_classifiable
                ),
            ],
            ["lang_pred", "score", "bits_per_byte"],
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_passages: int = 128,
    passage_characters: int = 512,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on ``labelled_df`` (text, lang), sampling at most ``max_passages`` per language.

    Each passage takes ``passage_characters`` from a seeded offset in one text, so long or heavily
    duplicated texts do not dominate. Rows with no language or no letters are ignored. If the
    combined sample could exceed ``MAX_SAMPLE_CHARACTERS``, raise ``ValueError`` rather than truncate.
    """
    num_positions = greatest(length("text") - passage_characters + 1, lit(1))
    start = pmod(xxhash64(lit(seed), "text"), num_positions).cast("int") + 1
    passages_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", substring("text", start, passage_characters).alias("passage"))
    max_total_passages = MAX_SAMPLE_CHARACTERS // passage_characters
    sample = sample_distinct(passages_df, "passage", max_passages, seed, "lang").take(
        max_total_passages + 1
    )
    if len(sample) > max_total_passages:
        raise ValueError("With this many languages, ask for fewer or shorter passages.")
    passages_by_language = defaultdict(list)
    for language, passage in sample:
        passages_by_language[language].append(passage)
    return LanguageModel(
        {
            language: SuffixAutomaton(
                _normalise_texts(pa.array([" ".join(passages)]))[0].tobytes()
            )
            for language, passages in passages_by_language.items()
        }
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model saved in ``folder``, for use on unlabelled corpora."""
    samples = sorted(spark.read.parquet(folder).select("lang", "sample").collect())
    return LanguageModel(
        {language: SuffixAutomaton(bytes(text)) for language, text in samples}
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the three ``LanguageModel.predict`` fields as columns, using only the ``text`` column.

    All rows are preserved, including duplicates. Existing columns with those names are overwritten.
    """
    prediction = model.predict(col("text"))
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse separators to single spaces, and return bytes and offsets."""
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
