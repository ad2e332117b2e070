from __future__ import annotations

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from quotemill.llm.queries import PACKING_VOCABULARY, SHARD_VOCABULARY
from quotemill.llm.tokens import Encoder
from tests.llm.corpora import encode_document, tokenizer

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0    　́.,'!0xXàΣİß語😀",
    *("  ", "'s", "'ll", "x,", " the", "...", "<|endoftext|>"),
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@cache
def forgetful_encoder(vocabulary: str) -> Encoder:
    return Encoder(tokenizer(vocabulary).to_str(), memory_bytes=40_000)


def encode_to_lists(encoder: Encoder, texts: pa.Array) -> list[list[int]]:
    ids, offsets = encoder.encode(texts)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, SHARD_VOCABULARY])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    expected = [encode_document(text, vocabulary) for text in texts]
    assert encode_to_lists(forgetful_encoder(vocabulary), sliced) == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer(SHARD_VOCABULARY).to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    text = "A box, then.\nMore"
    assert encode_to_lists(
        Encoder(prefix_space_tokenizer.to_str()), pa.array([text])
    ) == [[*prefix_space_tokenizer.encode(text).ids, 0]]
