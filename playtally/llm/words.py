"""Tokenize batches of text into flat arrays and hash arbitrary word spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from playtally.llm.batches import concat_text_bytes

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32

# Odd 64-bit multipliers: two from the SplitMix64 finalizer, and two polynomial hash bases.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace, with words indexed consecutively across all texts.

    Text t has ``counts[t]`` words starting at index ``first[t]``, and spans bytes
    ``text_starts[t]`` to ``text_stops[t]``. Word w is ``data[starts[w]:stops[w]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    text_stops: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        # Space padding separates the texts and keeps 8-byte reads of the last word in bounds.
        data, offsets = concat_text_bytes(texts, b" " * 8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        first = np.searchsorted(starts, offsets)
        return cls(
            data,
            offsets[:-1],
            offsets[1:] - 8,
            starts,
            stops,
            first[:-1],
            np.diff(first),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        u64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        lengths = self.stops - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_BASES[0]
        pending = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                u64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.stops[word]]
            )
        return hashes


class RollingHash:
    """Constant-time polynomial hash of any word span, with two independent variants."""

    def __init__(self, word_hashes: np.ndarray, variant: int = 0):
        base = _HASH_BASES[variant]
        powers = np.full(len(word_hashes), base, np.uint64).cumprod()
        self._sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
        self._inverses = np.full(
            len(self._sums), pow(base, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return ((self._sums[stops] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )
