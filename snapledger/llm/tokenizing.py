"""Cached corpus tokenization that produces the same token ids as the tokenizer library.

BPE tokenizers first split text by a pattern and never merge across those boundaries. Text can
therefore be split into pre-tokens at any guaranteed boundary, and each distinct pre-token only
needs to be encoded once per worker. Pre-tokens are keyed by 64-bit hash.
"""

from __future__ import annotations

import json
import os
from array import array
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapledger.llm.arrays import lengths_to_offsets, concat_ranges
from snapledger.llm.words import Words, is_alphanumeric, is_space, to_utf8_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

MAX_CACHED_PRETOKENS = 2**21
_MAX_CACHED_IDS = 2**24
_ENCODE_BATCH_SIZE = 4096

# Pre-tokenizers that always split before whitespace and between a letter or digit and punctuation:
# ByteLevel with its built-in regex, and Split with this pattern used by word-level vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Normalizers that do not depend on context across those split points.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON file or a SentencePiece ``.model``, read once so that it can be broadcast."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        return cls(file.read_bytes(), file.suffix == ".model")


class HashTable:
    """A vectorised linear-probing hash table that maps 64-bit hashes to int32 values."""

    def __init__(self, capacity: int):
        num_slots = 2 ** (2 * max(capacity, 1) - 1).bit_length()
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.full(num_slots, -1, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self._values[self._slots(keys)]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys. When keys collide on a free slot, one is inserted and the rest are retried."""
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slot_mask = len(self._keys) - 1
        slots = keys.view(np.int64) & slot_mask
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & slot_mask
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != 0)
            ]
        return slots


class LoadedTokenizer:
    """A loaded tokenizer that adds no special tokens and has truncation and padding disabled."""

    def __init__(self, file: TokenizerFile):
        self._is_splittable = not file.is_sentencepiece and _is_splittable(
            json.loads(file.content)
        )
        if file.is_sentencepiece:
            self._library = SentencePieceProcessor(
                model_proto=file.content, num_threads=1
            )
        else:
            self._library = Tokenizer.from_buffer(file.content)
            self._library.no_truncation()
            self._library.no_padding()

    def pretokens(self, texts: pa.Array) -> Words:
        """Split texts into independently encodable pre-tokens. Texts stay whole for unrecognised tokenizers."""
        data, text_offsets = to_utf8_buffer(texts)
        split_mask = (
            _find_safe_split_points(data)
            if self._is_splittable
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        bounds = np.flatnonzero(split_mask)
        return Words(data, text_offsets, bounds[:-1], bounds[1:])

    def encode(self, texts: list[str]) -> list[list[int]]:
        if isinstance(self._library, SentencePieceProcessor):
            return self._library.encode(texts)
        batches = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encoded = (
            self._library.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [encoding.ids for encoding in chain.from_iterable(encoded)]


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where a whitespace run starts or a comma or period follows a word."""
    is_whitespace = is_space(data)
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_end_whitespace = is_whitespace.copy()
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_punctuation = (data == ord(",")) | (data == ord("."))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (is_whitespace[1:] & ~may_end_whitespace[:-1]) | (
        is_punctuation[1:] & is_alphanumeric(data[:-1])
    )
    return split_mask


def _is_splittable(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    def is_split_safe(token: dict) -> bool:
        data = np.frombuffer(f"a{token['content']}".encode(), np.uint8)
        return not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_safe_split_points(data).any()
        )

    first_step = next(iter(get_steps("pre_tokenizer", "pretokenizers")), {})
    return (
        any(
            pre_tokenizer.items() <= first_step.items()
            for pre_tokenizer in _PRE_TOKENIZERS
        )
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_split_safe, config.get("added_tokens", [])))
    )


class EncodingCache:
    """A per-worker cache of token ids, keyed by pre-token and cleared when full."""

    def __init__(
        self, tokenizer: LoadedTokenizer, capacity: int = MAX_CACHED_PRETOKENS
    ):
        self.vocabulary = tokenizer
        self._capacity = capacity
        self._clear(capacity)

    def lengths(self, pretokens: Words, indices: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token at ``indices``."""
        return self._find(pretokens, indices)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        pretokens = self.vocabulary.pretokens(texts)
        starts, lengths = self._find(pretokens, np.arange(len(pretokens)))
        token_ids = np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, lengths)]
        return token_ids, lengths_to_offsets(lengths)[pretokens.offsets]

    def _clear(self, capacity: int) -> None:
        self._entries, self._ids, self._offsets = (
            HashTable(capacity),
            array("I"),
            array("q", [0]),
        )

    def _find(
        self, pretokens: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count of each pre-token at ``indices``, encoding any cache misses."""
        if (
            len(self._offsets) + len(indices) > self._capacity
            or len(self._ids) > _MAX_CACHED_IDS
        ):
            self._clear(max(self._capacity, len(indices)))
        hashes = pretokens.hashes[indices]
        entries = self._entries.get(hashes)
        misses = np.flatnonzero(entries < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        encoded = self.vocabulary.encode(
            pretokens.strings(indices[misses[first_indices]])
        )
        new_entries = len(self._offsets) - 1 + np.arange(len(new_hashes))
        for token_ids in encoded:
            self._ids.fromlist(token_ids)
            self._offsets.append(len(self._ids))
        self._entries.put(new_hashes, new_entries)
        entries[misses] = new_entries[inverse]
        offsets = np.frombuffer(self._offsets, np.int64)
        starts = offsets[entries]
        return starts, offsets[entries + 1] - starts


_caches: WeakKeyDictionary[Broadcast, EncodingCache] = WeakKeyDictionary()


def get_worker_cache(file: Broadcast) -> EncodingCache:
    """Get or create this Python worker's cache for a broadcast :class:`TokenizerFile`.

    A worker retains a broadcast while its tasks use it. The cache has the same lifetime, so it is
    reused across the tasks of one job without holding memory during the next.
    """
    if file not in _caches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _caches[file] = EncodingCache(LoadedTokenizer(file.value))
    return _caches[file]
