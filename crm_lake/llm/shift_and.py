"""Match multiple glob patterns with a single Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern has a start bit plus one bit per byte it consumes, and all bits are packed into 64-bit words.
Each input byte advances all patterns with one shift and two masks; a wildcard is a self-loop that lets a bit
stay set. There is no backtracking, so no pattern or input can cause pathological matching time.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_TOKEN = re.compile(r"\\.|\*\*|.", re.S)
_BYTES = np.arange(256)
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10
_WITHIN_SEGMENT = _BYTES != ord("/")
_MAX_STATE_WORDS_PER_BATCH = 1 << 20


class GlobAutomaton:
    """Matches entire strings against glob patterns.

    `?` matches one character except `/`, `*` any sequence without `/`, and `**` any sequence.
    A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        empty_mask = np.zeros(256, bool)
        transitions = []
        self_loops = []
        start_states = []
        accept_states = []
        for pattern in patterns:
            start_states.append(len(transitions))
            transitions.append(empty_mask)
            self_loops.append(empty_mask)
            for token in _TOKEN.findall(pattern):
                if token in ("*", "**"):
                    self_loops[-1] = self_loops[-1] | _WITHIN_SEGMENT | (token == "**")
                elif token == "?":
                    transitions.append(_WITHIN_SEGMENT & ~_IS_CONTINUATION_BYTE)
                    self_loops.append(_IS_CONTINUATION_BYTE)
                else:
                    transitions.extend(_BYTES == byte for byte in token[-1].encode())
                    self_loops.extend(empty_mask for _ in token[-1].encode())
            accept_states.append(len(transitions) - 1)
        padding = [empty_mask] * (64 - len(transitions) % 64)
        bits = np.arange(len(transitions) + len(padding))
        self._enters, self._stays = (
            _pack_bits(np.array(masks + padding).T)
            for masks in (transitions, self_loops)
        )
        self._starts, self._ends = (
            _pack_bits(np.isin(bits, states))
            for states in (start_states, accept_states)
        )
        self._pattern_of_bit = np.searchsorted(accept_states, bits)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1. Nulls are treated as empty strings."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        lengths = np.diff(offsets)
        data = np.frombuffer(data or b"", np.uint8)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, _MAX_STATE_WORDS_PER_BATCH // len(self._starts))
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan the texts in lockstep and return their final states. Texts must be sorted by descending length."""
        states = np.tile(self._starts, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (shifted & self._enters[byte]) | (state & self._stays[byte])
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._ends
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), word_index]
        lowest_bit = np.bitwise_count(word ^ (word - 1)) - 1
        return np.where(
            word != 0, self._pattern_of_bit[64 * word_index + lowest_bit], -1
        )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(flags, axis=-1, bitorder="little")).view(
        "<u8"
    )
