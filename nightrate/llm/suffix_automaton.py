"""Byte-level suffix automata and vectorized cross-parsing of many texts against one automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from nightrate.llm.runtime import sizes_to_offsets

# Terminates a text and pads its last block. Never occurs in UTF-8 and is not counted as a phrase.
PADDING = 0xFF


class TextBlocks(NamedTuple):
    """Texts split into equal-sized `columns`, so texts of any length can be parsed in lockstep."""

    columns: np.ndarray
    first_columns: np.ndarray
    n_padding: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], size: int = 512) -> Self:
        """Split one or more texts into padded blocks. Block `size` does not affect parse results."""
        n_full_blocks, remainder = np.divmod([len(text) for text in texts], size)
        n_padding = size - remainder
        padded = (
            text + bytes([PADDING]) * n for text, n in zip(texts, n_padding.tolist())
        )
        columns = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, size).T.copy()
        return cls(columns, sizes_to_offsets(n_full_blocks + 1)[:-1], n_padding)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a sample. It has at most 2n states and 3n edges."""

    sample_size: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> Self:
        """Build the automaton byte by byte (Blumer et al., 1985). State 0 is the initial state."""
        edges: list[dict[int, int]] = [{}]
        max_length, suffix_link, last = [0], [-1], 0
        for byte in sample:
            state, last = last, len(edges)
            edges.append({})
            max_length.append(max_length[state] + 1)
            suffix_link.append(0)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            next_state = edges[state][byte]
            if max_length[next_state] == max_length[state] + 1:
                suffix_link[last] = next_state
                continue
            clone = len(edges)
            edges.append(edges[next_state].copy())
            max_length.append(max_length[state] + 1)
            suffix_link.append(suffix_link[next_state])
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and edges[state].get(byte) == next_state:
                edges[state][byte] = clone
                state = suffix_link[state]
        return cls(
            len(sample),
            np.repeat(
                np.arange(len(edges), dtype=np.int32),
                [len(outgoing) for outgoing in edges],
            ),
            np.array([byte for outgoing in edges for byte in outgoing], np.uint8),
            np.array(
                [target for outgoing in edges for target in outgoing.values()], np.int32
            ),
        )

    def count_phrases(self, blocks: TextBlocks) -> np.ndarray:
        """Count the phrases in each text's longest-match parse. An unseen byte is one phrase.

        All blocks advance in lockstep, each assumed to start a new phrase. Every step is a single
        lookup in a transition table where a mismatch leads directly to the start of the next
        phrase. The counts are then corrected for matches that span block boundaries.
        """
        table, byte_to_code, n_codes = self._steps()
        codes = byte_to_code.take(blocks.columns)
        first_state_offset = n_codes * n_codes
        row_offsets = np.zeros(codes.shape[1], np.int32)
        n_phrases = np.zeros(codes.shape[1], np.int32)
        for column_codes in codes:
            row_offsets += column_codes
            row_offsets = table.take(row_offsets)
            n_phrases += row_offsets < first_state_offset
        n_phrases += np.fromiter(
            _boundary_corrections(table, first_state_offset, codes, row_offsets),
            np.int32,
        )
        return np.add.reduceat(n_phrases, blocks.first_columns) - blocks.n_padding

    def _steps(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the flattened transition table, the byte-to-code lookup and the number of codes.

        Each table entry is the offset of the next row. Code 0 represents all unseen bytes. The
        first `n_codes` rows mark a phrase that just started with that code; the remaining rows are
        the automaton's states.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols, minlength=256))
        n_codes = len(alphabet) + 1
        byte_to_code = np.zeros(256, np.uint8)
        byte_to_code[alphabet] = np.arange(1, n_codes)
        n_states = self.targets.max(initial=0) + 1
        table = np.tile(
            np.arange(n_codes, dtype=np.int32) * n_codes, (n_codes + n_states, 1)
        )
        table[n_codes + self.sources, byte_to_code[self.symbols]] = (
            n_codes + self.targets
        ) * n_codes
        table[1:n_codes] = table[table[n_codes, 1:] // n_codes]
        return table.ravel(), byte_to_code, n_codes


def _boundary_corrections(
    table: np.ndarray,
    first_state_offset: int,
    codes: np.ndarray,
    final_offsets: np.ndarray,
) -> Iterator[int]:
    """Yield each block's phrase count correction for resuming from the previous block's end state.

    The actual and assumed parses are replayed only until they converge, which takes a phrase or
    two in prose. In the worst case every byte is visited once.
    """
    transitions = memoryview(table)
    flat_codes = memoryview(codes.ravel())
    actual = 0
    for block, final_offset in enumerate(final_offsets.tolist()):
        assumed = correction = 0
        for code in flat_codes[block :: len(final_offsets)]:
            if actual == assumed:
                actual = final_offset
                break
            actual = transitions[actual + code]
            assumed = transitions[assumed + code]
            correction += (actual < first_state_offset) - (assumed < first_state_offset)
        yield correction
