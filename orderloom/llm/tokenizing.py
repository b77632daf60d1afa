"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderloom.llm.arrays import KeyGroups, from_binary, to_binary
from orderloom.llm.words import TokenizedTexts

# Capacity of each worker's token cache, at about 50 bytes per piece. The cache is reset when it fills up.
MAX_CACHED_PIECES = 1 << 21
_PIECES_PER_CALL = 64
# Delimits the pieces in one tokenizer call. This control character is rare; inputs containing it are encoded one by one.
_SEPARATOR = "\x01"

# Covers every upper- and lowercase letter followed by every punctuation mark, plus whitespace edge cases.
_PROBE_TEXT = " ".join(
    [
        *(
            f"Ab{letter}{mark}s"
            for letter in string.ascii_letters
            for mark in string.punctuation
        ),
        " The NEXT\tone's\n\n12  3 é ́\r\n- - \x0b日本 語 \x0c",
    ]
)
_BYTE_TO_CHAR_CLASS = bytes(
    1 if chr(b) in string.ascii_letters else 2 if chr(b) in string.punctuation else 0
    for b in range(256)
)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across the tasks of a Python worker."""
    return TextEncoder(definition)


class TextEncoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as ordinary text.

    Some tokenizers ignore case and whitespace, and never merge a letter with the punctuation after it. For these, a
    text can be pre-tokenized into *pieces* (lowercased words and punctuation) that are encoded independently. Nearly
    all pieces recur, so each is encoded once and cached. A probe text detects such tokenizers; all others receive the
    texts unmodified.
    """

    def __init__(self, definition: str, most_pieces: int = MAX_CACHED_PIECES):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()

        self._most_pieces = most_pieces
        self._memory = _TokenCache(0)
        self._separator = self._encode_whole([_SEPARATOR])[0]
        piecewise_ids = self._encode_pieces(
            _pre_tokenize(pa.array([_PROBE_TEXT])).strings()
        )[0]
        self.by_piece = np.array_equal(
            piecewise_ids, self._encode_whole([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each. Null text has no tokens."""
        texts = texts.fill_null("")
        if not self.by_piece:
            return self._encode_whole(texts.to_pylist())
        pieces = _pre_tokenize(texts)
        ids, offsets = from_binary(self._look_up(pieces), np.uint32)
        return ids, np.diff(offsets[pieces.bounds])

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array(list(map(len, ids)))

    def _look_up(self, pieces: TokenizedTexts) -> pa.Array:
        """Return the token ids of each piece as bytes. Cache misses are encoded and added to the cache."""
        if not self._memory.has_room_for(len(pieces.hashes)):
            self._memory = _TokenCache(max(self._most_pieces, len(pieces.hashes)))
        cache = self._memory
        slots = cache.slots_of(pieces.hashes)
        entries = cache.entries[slots]
        if len(misses := np.flatnonzero(entries < 0)):
            unique_misses = misses[KeyGroups.of(slots[misses]).examples()]
            cache.add(
                slots[unique_misses],
                *self._encode_pieces(pieces.strings(unique_misses)),
            )
            entries[misses] = cache.entries[slots[misses]]
        return cache.ids().take(entries)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        starts = range(0, len(pieces), _PIECES_PER_CALL)
        ids, counts = zip(
            *(
                self._encode_together(pieces[start : start + _PIECES_PER_CALL])
                for start in starts
            )
        )
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_together(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces as one delimited string, which is cheaper than encoding each one separately."""
        ids, _ = self._encode_whole([f" {_SEPARATOR} ".join([*pieces, ""])])
        if len(self._separator) != 1 or len(
            ends := np.flatnonzero(ids == self._separator)
        ) != len(pieces):
            return self._encode_whole(pieces)
        return ids[ids != self._separator], np.diff(ends, prepend=-1) - 1


class _TokenCache:
    """A hash table mapping 64-bit piece hashes to their ``entries`` in ``ids``, with a maximum load factor of 0.5."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._mask = (2 << (capacity - 1).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.uint64)
        self.entries = np.full(self._mask + 1, -1, np.int32)
        self._count = 0
        self._ends = np.zeros(capacity + 1, np.int32)
        self._content = bytearray()

    def has_room_for(self, n_pieces: int) -> bool:
        return (
            self._count + n_pieces <= self._capacity
            and len(self._content) <= 32 * self._capacity
        )

    def add(self, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.entries[slots] = entries = self._count + np.arange(len(slots))
        self._ends[entries + 1] = len(self._content) + ids.itemsize * np.cumsum(counts)
        self._content += ids.tobytes()
        self._count += len(slots)

    def ids(self) -> pa.Array:
        """Return a zero-copy binary view of every entry's token ids. It must be released before the next ``add``."""
        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)

    def slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing. A new hash is inserted into the first free slot."""
        keys = np.maximum(hashes, 1)
        slots = (hashes & self._mask).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            to_insert = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = slots[pending] + 1 & self._mask
        return slots


def _pre_tokenize(texts: pa.Array) -> TokenizedTexts:
    content, offsets = from_binary(texts, np.uint8)
    char_classes = np.frombuffer(
        content.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    split_points = (
        np.flatnonzero((char_classes[:-1] == 1) & (char_classes[1:] == 2)) + 1
    )
    normalized = np.insert(content, split_points, ord(" "))
    # Don't lowercase a letter before a non-ASCII character: a combining accent might compose only with lowercase.
    normalized[:-1] |= (
        (normalized[:-1] - ord("A") < 26) & (normalized[1:] < 0x80)
    ).view(np.uint8) * 0x20
    return TokenizedTexts(
        to_binary(normalized, offsets + np.searchsorted(split_points, offsets)).view(
            pa.string()
        )
    )
