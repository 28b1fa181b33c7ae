"""Vectorized word tokenization and hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartera.llm.arrays import (
    flatten_bytes,
    mix64,
    generate_odd_multipliers,
    expand_group_indices,
)

# Tokenizer alphabets: translation tables that map word bytes to 1 and delimiter bytes to 0.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Words up to this length use vectorized hashing in 8-byte chunks; longer ones are hashed singly.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    ``data`` holds the UTF-8 texts starting at ``text_offsets``, each followed by a space. Word ``w``
    is ``data[starts[w]:ends[w]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_SPACE, *, lower: bool = False
    ) -> "Words":
        """Tokenize into runs of ``alphabet``. ``lower`` affects only A-Z. Nulls have no words."""
        filled_texts = texts.cast(pa.string()).fill_null("")
        joined, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(filled_texts, "", " ")
        )
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        data = joined.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(data.translate(alphabet), dtype=bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        offsets = np.searchsorted(starts, text_offsets)
        return cls(data.lower() if lower else data, text_offsets, starts, ends, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(lengths)
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - byte_offset
            chunk = (
                uint64_view[self.starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position within that text of every ``width``-word window."""
        return expand_group_indices(np.maximum(self.counts - width + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


def hash_windows(
    hashes: np.ndarray, window_starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the ``width`` values at each window start. Different seeds give independent hashes."""
    multiplier = generate_odd_multipliers(seed + 1)[seed]
    combined = np.zeros(len(window_starts), dtype=np.uint64)
    for offset in range(width):
        combined *= multiplier
        combined += hashes[offset:][window_starts]
    return mix64(combined)
