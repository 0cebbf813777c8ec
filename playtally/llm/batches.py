"""Helpers for processing Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds task memory: intermediate arrays use tens of bytes per byte of text.
_CHUNK_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices with a few megabytes of text each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(chunk_ids)), len(texts)]
    ):
        yield slice(start, stop)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a few megabytes of ``text`` each."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_text_slices(batch["text"]))


def concat_text_bytes(
    texts: pa.Array, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the bytes and offsets.

    Nulls are treated as empty strings.
    """
    filled = texts.cast(pa.binary()).fill_null(b"")
    terminated = pc.binary_join_element_wise(filled, b"", terminator)
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a Python string, treating nulls as empty and replacing invalid UTF-8."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row where any column changes value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def enumerate_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all (i, j) with 0 <= j < counts[i], in order, as two parallel arrays."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal, non-null numeric keys.

    An alternative to ``applyInArrow`` for many small groups, avoiding a round trip per group.
    """
    group_chunks: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(*key_columns)), len(batch)]
        ):
            key = [column[start] for column in key_columns]
            if group_chunks and key != current_key:
                yield pa.concat_batches(group_chunks)
                group_chunks = []
            current_key = key
            group_chunks.append(batch[start:stop])
    if group_chunks:
        yield pa.concat_batches(group_chunks)
