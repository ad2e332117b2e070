"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotemill.llm.batches import split_bytes, sizes_to_offsets, texts_to_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
END_OF_DOCUMENT = 0

# Word cache size limit per Python worker. Exceeding it clears the entire cache.
MAX_CACHE_BYTES = 56 << 20

# Larger batches have a lower share of distinct words, so they need fewer lookups overall.
ENCODE_BATCH_BYTES = 6 << 20

# Uncached words are encoded in batches, delimited by a special token. No word can contain it,
# because a word ends before a comma that follows a letter.
_SEPARATOR = "x,"
_WORDS_PER_CALL = 128

# Covers every type of word boundary. Tokenizers that merge across any use whole-text encoding.
_PROBE_TEXT = "It's 12 345,6.\n\nNew  line,\ttab .\r\n e\u0301 \u0301 x\u00a0 y\u3000 ... z;\n(a) b "

# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_IS_UNICODE_SPACE_END = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file for ``get_encoder``, so executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_encoder(vocabulary: Broadcast) -> Encoder:
    """Return the worker's encoder, cached on the broadcast value for reuse across tasks."""
    state = vocabulary.value
    if "encoder" not in state:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state["encoder"] = Encoder(state["definition"])
    return state["encoder"]


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Byte-pair tokenizers split text into words before merging, so a word has the same ids
    regardless of context. A cache lookup is several times faster than re-encoding.
    """

    def __init__(self, definition: str, memory_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = _load_tokenizer(definition)
        expected, _ = self._encode_whole(pa.array([_PROBE_TEXT]))
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self._memory_bytes = memory_bytes
        self._known = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()
        self._is_word_based = np.array_equal(
            self._encode_words(pa.array([_PROBE_TEXT]))[0], expected
        )
        if not self._is_word_based:
            self._tokenizer = _load_tokenizer(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of all texts, each terminated by ``END_OF_DOCUMENT``.

        Null texts are treated as empty.
        """
        ids, offsets = (
            self._encode_words if self._is_word_based else self._encode_whole
        )(texts)
        return np.insert(ids, offsets[1:], END_OF_DOCUMENT), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ask(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_tokens) for text_tokens in ids]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = texts_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_bytes(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return ids.values.to_numpy(), offsets

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for each of the distinct ``words``, encoding and caching any misses."""
        if self._known.nbytes > self._memory_bytes:
            self._known = self._known.schema.empty_table()
        # Hash the few input words and scan the cache, which avoids a hash table over the cache.
        indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        indices = indices.drop_null().to_numpy()
        missing = np.delete(np.arange(len(words)), indices)
        new_entries = pa.table(
            {"word": words.take(missing), "ids": self._learn(words.take(missing))}
        )
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays(
            [*cached_ids.chunks, new_entries["ids"].combine_chunks()]
        )
        return ids.take(np.argsort(np.append(indices, missing)))

    def _learn(self, words: pa.Array) -> pa.ListArray:
        separator, words = (
            _SEPARATOR.encode(),
            words.to_numpy(zero_copy_only=False).tolist(),
        )
        batches = (
            separator.join([*words[start : start + _WORDS_PER_CALL], b""])
            for start in range(0, len(words) + 1, _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ask(batch.decode(errors="replace")) for batch in batches]
        )
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        offsets = np.append(0, ends - np.arange(len(words)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _ask(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.fromiter(encoding.ids, TOKEN_ID_DTYPE)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets where whitespace begins or a comma or period follows an ASCII letter."""
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = (data == ord(",")) | (data == ord("."))
    ends = (
        np.flatnonzero(
            is_space[1:] & ~is_space[:-1] | is_punctuation[1:] & is_letter[:-1]
        )
        + 1
    )
    # Drop boundaries after a non-ASCII space, where the whitespace run has already started.
    after_multibyte = np.flatnonzero(data[ends - 1] >= 0x80)
    return np.delete(
        ends, after_multibyte[_IS_UNICODE_SPACE_END[data[ends[after_multibyte] - 2]]]
    )
