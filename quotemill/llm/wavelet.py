"""Huffman-shaped wavelet matrix over a sequence of token ids.

Bit plane ``d`` stores bit ``d`` of each token's code, with tokens stably sorted by their bit in
the previous plane. Frequent tokens have short codes and appear in fewer planes, so the total size
is close to the sequence's zero-order entropy, and queries run without decompressing it
(Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

from quotemill.llm.batches import sizes_to_offsets

_WORD_DTYPE = np.dtype("<u8")
_COUNT_DTYPE = np.dtype("<u4")

# The rank directory stores one 32-bit count per eight-word block, a space overhead of 1/16.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """Bit vector with vectorised rank and select queries."""

    def __init__(self, size: int, words: np.ndarray, ones_before: np.ndarray):
        self.size = size
        self.words = words
        self.ones_before = ones_before
        self.zeros = size - int(ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array into whole blocks, padded so position ``len(bits)`` is valid."""
        packed = np.packbits(bits, bitorder="little")
        size = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        words = np.pad(packed, (0, size - len(packed))).view(_WORD_DTYPE)
        popcounts = np.bitwise_count(words).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        return cls(len(bits), words, sizes_to_offsets(popcounts).astype(_COUNT_DTYPE))

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        packed = self.words.view(np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return self.words.view(np.uint8)[positions // 8] >> positions % 8 & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        num_bits = np.clip(offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        shifted = self.words.reshape(-1, _BLOCK_WORDS)[blocks] << (
            64 - num_bits
        ).astype(_WORD_DTYPE)
        return self.ones_before[blocks] + np.bitwise_count(shifted).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions

    def below(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next plane, where entries with a zero bit come first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """Compressed token sequence supporting random access, count and occurrence queries."""

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        depths: np.ndarray,
        planes: list[BitPlane],
    ):
        """Initialise from sorted distinct ``tokens``, their counts and code lengths (``depths``)."""
        self._tokens = tokens
        self._counts = counts
        self._depths = depths
        self._codes = _codes(depths)
        self._planes = planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a non-empty array of fewer than 2**32 ids."""
        counts = np.bincount(ids)
        tokens = np.flatnonzero(counts)
        depths = _huffman_code_lengths(counts[tokens])
        code_table = np.zeros(
            len(counts), np.uint32 if depths.max() <= 32 else np.uint64
        )
        code_table[tokens] = _codes(depths)
        codes = code_table.take(ids)
        planes = []
        for depth in range(depths.max()):
            bits = codes & (1 << depth) != 0
            planes.append(BitPlane.of(bits))
            codes = codes.take(
                _stable_partition_indices(bits)[
                    : counts[tokens[depths > depth + 1]].sum()
                ]
            )
        return cls(
            tokens.astype(_COUNT_DTYPE),
            counts[tokens].astype(_COUNT_DTYPE),
            depths,
            planes,
        )

    @classmethod
    def from_sections(cls, sections: Sequence[bytes]) -> WaveletMatrix:
        """Deserialise the output of ``sections`` without copying the plane buffers."""
        tokens, counts, depths = map(
            np.frombuffer, sections[:3], (_COUNT_DTYPE, _COUNT_DTYPE, np.uint8)
        )
        planes = [
            BitPlane(
                int(counts[depths > depth].sum()),
                np.frombuffer(words, _WORD_DTYPE),
                np.frombuffer(ranks, _COUNT_DTYPE),
            )
            for depth, (words, ranks) in enumerate(
                zip(sections[3::2], sections[4::2], strict=True)
            )
        ]
        return cls(tokens, counts, depths, planes)

    def sections(self) -> Iterator[bytes]:
        """Yield the serialised codebook, then the words and rank directory of each plane."""
        yield from (
            array.tobytes() for array in (self._tokens, self._counts, self._depths)
        )
        for plane in self._planes:
            yield from (plane.words.tobytes(), plane.ones_before.tobytes())

    def __len__(self) -> int:
        return self._planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``."""
        result = np.zeros(len(positions), _COUNT_DTYPE)
        pending = np.arange(len(positions))
        codes = np.zeros(len(positions), np.int64)
        next_sizes = [plane.size for plane in self._planes[1:]] + [0]
        for depth, (plane, next_size) in enumerate(
            zip(self._planes, next_sizes, strict=True)
        ):
            bits = plane.at(positions)
            codes = codes | bits << depth
            positions = plane.below(bits, positions)
            is_done = positions >= next_size
            is_leaf = self._depths == depth + 1
            leaf_indices = np.searchsorted(self._codes[is_leaf], codes[is_done])
            result[pending[is_done]] = self._tokens[is_leaf][leaf_indices]
            pending = pending[~is_done]
            codes = codes[~is_done]
            positions = positions[~is_done]
        return result

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, end)``."""
        lower, upper = self._narrow(token, start, len(self) if end is None else end)
        return int(upper - lower)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._narrow(token, 0, len(self)))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        ids = np.zeros(0, _COUNT_DTYPE)
        for depth in range(len(self._planes), 0, -1):
            is_leaf = self._depths == depth
            permuted = np.append(
                ids, np.repeat(self._tokens[is_leaf], self._counts[is_leaf])
            )
            ids = np.empty_like(permuted)
            ids[_stable_partition_indices(self._planes[depth - 1].bits())] = permuted
        return ids

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs of the token's code, or an empty list if it is absent."""
        index = np.searchsorted(self._tokens, token)
        if index == len(self._tokens) or self._tokens[index] != token:
            return []
        planes = self._planes[: self._depths[index]]
        return [
            (plane, int(self._codes[index]) >> depth & 1)
            for depth, plane in enumerate(planes)
        ]

    def _narrow(self, token: int, start: int, end: int) -> np.ndarray:
        path = self._path(token)
        bounds = np.array([start, end if path else start])
        for plane, bit in path:
            bounds = plane.below(bit, bounds)
        return bounds


def _stable_partition_indices(bits: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(~bits), np.flatnonzero(bits))


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the Huffman code length of each symbol, with a minimum of one bit."""
    heap = sorted(zip(counts.tolist(), range(len(counts)), strict=True))
    parents = [0] * (2 * len(counts) - 1)
    for parent in range(len(counts), len(parents)):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = parent
        heapq.heappush(heap, (left_count + right_count, parent))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.maximum(depths[: len(counts)], 1).astype(np.uint8)


def _codes(depths: np.ndarray) -> np.ndarray:
    """Assign LSB-first codes of the given lengths. Codes ending at a plane sort last in it."""
    codes = np.zeros(len(depths), np.int64)
    internal_nodes = np.zeros(1, np.int64)
    for depth in range(depths.max()):
        children = np.append(internal_nodes, internal_nodes | 1 << depth)
        leaves = np.flatnonzero(depths == depth + 1)
        internal_nodes, codes[leaves] = np.split(
            children, [len(children) - len(leaves)]
        )
    return codes
