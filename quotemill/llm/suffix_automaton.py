"""Suffix automata for vectorized, greedy longest-match parsing of texts into phrases."""

from __future__ import annotations

import numpy as np

from quotemill.llm.batches import expand_ranges

# Texts are split into chunks of this size and parsed in lockstep. Phrases never span chunks.
CHUNK_BYTES = 512


class TextChunks:
    """Text chunks in column-major layout: ``columns[i]`` holds byte ``i`` of each chunk."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        counts = -(-np.diff(offsets) // CHUNK_BYTES)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = (
            offsets[text_indices]
            + expand_ranges(np.zeros_like(counts), counts) * CHUNK_BYTES
        )
        sizes = np.minimum(offsets[text_indices + 1] - starts, CHUNK_BYTES)
        # Sort longest first so that the active chunks always form a prefix.
        order = np.argsort(-sizes, kind="stable")
        starts = starts[order]
        active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        self.texts = len(counts)
        self.owners = text_indices[order]
        self.columns = [
            data.take(starts[:count] + i) for i, count in enumerate(active_counts)
        ]


class SuffixAutomaton:
    """Accepts exactly a text's substrings, with under two states and three transitions per byte."""

    def __init__(self, text: bytes):
        self.text, self.size = text, len(text)
        self._alphabet = np.unique(np.frombuffer(text, np.uint8))
        edges = _build_transitions(text)
        self._states = len(edges)
        self._sources = np.repeat(
            np.arange(len(edges), dtype=np.int32), list(map(len, edges))
        )
        self._symbols = np.array([symbol for row in edges for symbol in row], np.uint8)
        self._targets = np.array(
            [target for row in edges for target in row.values()], np.int32
        )

    def count_phrases(self, chunks: TextChunks) -> np.ndarray:
        """Count the longest-match phrases in each text. An unseen byte counts as one phrase."""
        table, byte_to_column = self._transitions()
        width = len(self._alphabet) + 1
        states = np.full(len(chunks.owners), (width - 1) * width, np.int32)
        phrase_counts = np.zeros(len(states), np.int16)
        for column in chunks.columns:
            states = table.take(states[: len(column)] + byte_to_column.take(column))
            phrase_counts[: len(column)] += states < width * width
        return np.bincount(chunks.owners, phrase_counts, chunks.texts)

    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a flat transition table of next-state offsets and a byte-to-column mapping.

        The first rows are extra states, one per symbol, marking the start of a phrase with that
        symbol. All missing transitions lead to them, so parsing takes one lookup per byte.
        """
        width = len(self._alphabet) + 1
        byte_to_column = np.full(256, width - 1)
        byte_to_column[self._alphabet] = np.arange(width - 1)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + self._states, 1)
        )
        columns = byte_to_column[self._symbols]
        table[width + self._sources, columns] = (width + self._targets) * width
        is_root_edge = self._sources == 0
        table[columns[is_root_edge]] = table[width + self._targets[is_root_edge]]
        return table.ravel(), byte_to_column


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    edges, links, depths = [], [], []

    def add_state(transitions: dict[int, int], suffix_link: int, depth: int) -> int:
        edges.append(transitions)
        links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    last = add_state({}, -1, 0)
    for symbol in text:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = edges[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = add_state(dict(edges[target]), links[target], depths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = links[state]
    return edges
