"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from snapledger.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges

_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its offsets. Nulls are treated as empty strings."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits."""
    return ((data | 0x20) - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)


def hash_windows(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` symbols."""
    num_windows = max(len(symbols) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += symbols[offset : offset + num_windows]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges of ``data`` and indexed across the batch.

    ``text_offsets`` holds the start byte of each text, followed by the end offset of the last one.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split the texts on ASCII whitespace."""
        data, text_offsets = to_utf8_buffer(texts)
        return cls.of_runs(data, text_offsets, ~is_space(data))

    @classmethod
    def of_runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> Words:
        """Build words from contiguous runs of ``in_word`` bytes, splitting at text boundaries."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(data, text_offsets, starts, ends)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in eight-byte blocks and vectorized across words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_block(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _BYTE_MASKS.take(remaining_bytes, mode="clip")

        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN_RATIO_64 ^ read_block(self.starts, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ read_block(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def strings(self, indices: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in bounds]
