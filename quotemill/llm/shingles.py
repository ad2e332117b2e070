"""Task-local helpers for word shingle sets, MinHash signatures and pairwise intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotemill.llm.batches import group_offsets, sizes_to_offsets

TOKEN_DTYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 1024
_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words produces one
    shingle, and a null or blank text produces an empty set.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero padding stops shingles from crossing text boundaries and completes a short text's shingle.
    starts = sizes_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * shingle_size] = hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        shingles ^= shingles >> np.uint64(29)
        shingles = (shingles + padded[offset : offset + len(shingles)]) * np.uint64(
            0x9E3779B97F4A7C15
        )
    ends = starts[:-1] + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _distinct(shingles[start:end])
        for start, end in zip(starts[:-1], ends, strict=True)
    ]


def compute_minhash_tokens(
    sets: Sequence[np.ndarray], num_permutations: int, seed: int
) -> np.ndarray:
    """Compute each set's MinHash signature, keeping 16 bits of the minimum per random permutation."""
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=num_permutations, dtype=np.uint32
        )
        | 1
    )
    signatures = np.full(
        (len(sets), num_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, elements in zip(signatures, sets, strict=True):
        high_bits = (elements >> np.uint64(32)).astype(np.uint32)[:, None]
        for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                (high_bits[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(
                    axis=0
                ),
                out=signature,
            )
    return signatures.astype(TOKEN_DTYPE)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    sizes = [len(elements) for elements in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    frequencies = np.diff(group_offsets(elements[order]))
    is_shared = frequencies > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(is_shared, frequencies)]
    ]
    columns = np.repeat(np.arange(is_shared.sum()), frequencies[is_shared])
    overlap_counts = np.zeros((len(sets), len(sets)), np.int64)
    block_width = _MAX_MATRIX_CELLS // len(sets)
    for first_col in range(0, is_shared.sum(), block_width):
        start, end = np.searchsorted(columns, [first_col, first_col + block_width])
        incidence = np.zeros((len(sets), columns[end - 1] - first_col + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - first_col] = 1
        overlap_counts += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlap_counts, sizes)
    return overlap_counts


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
