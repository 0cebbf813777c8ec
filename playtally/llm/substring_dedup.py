"""Deduplicate substrings across a corpus using difference-cover anchors.

A difference cover is a set of residues modulo a period such that every residue is the difference
of two members. Wherever two equal windows start, some shift below the period therefore moves both
onto cover positions. So only short *anchors* at those positions are hashed (4 of every 13 word
positions by default), and every duplicate window shares an anchor with its first occurrence.

Matching anchors are then extended without generating pairs:

1. An anchor's *context* spans all the windows that contain it. If it equals an earlier anchor's
   context, all of these windows are duplicates. This resolves the interior of long matches.
2. Equal anchors with different contexts lie at match boundaries. Only their windows are hashed
   individually, and compared in the same way.

The comparison is a reduction that leaves at most two pending rows per hash. It runs map-side before
the shuffle and again batch by batch after it, so it tolerates skew from passages that occur in any
fraction of the documents. Spans are considered equal if two 64-bit hashes match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, when

from playtally.llm.batches import (
    enumerate_ranges,
    run_start_mask,
    iter_text_chunks,
    iter_text_slices,
)
from playtally.llm.frames import save, unique_column_name, with_struct_fields
from playtally.llm.words import RollingHash, TokenizedTexts

WINDOW_WORDS = 20

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("check", "i8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("state", "i1"),
    ]
)
_OCCURRENCE_SCHEMA = "key long, check long, doc_id long, position int, state byte"
_PENDING, _REPEATED, _DIVERGING = range(3)
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, stop: int>>"

# Up to this period, the smallest cover is found by exhaustive search.
_MAX_SEARCH_PERIOD = 31


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period`` with at most about 2 sqrt(period) residues."""
    if period > _MAX_SEARCH_PERIOD:
        step = math.isqrt(period - 1) + 1
        return tuple(
            sorted({*range(step), *(step * n % period for n in range(1, step + 1))})
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_duplicate_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS, period: int | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id`` and then by start position, so the first is kept. Words
    are separated by ASCII whitespace and compared without normalisation. Each word is removed with
    its trailing whitespace; all other whitespace is preserved. Adds ``n_words`` of the input,
    ``n_removed``, and the removed ``spans`` (zero-based word offsets ``start`` and exclusive
    ``stop``).

    ``period`` only affects performance: a longer one gives fewer but shorter anchors, which match
    by chance more often. It defaults to about two thirds of the window.

    Null, empty and short texts are unchanged. Rows with a null id are also unchanged and excluded
    from matching. Long texts are not truncated. Rows that share an id are treated as one document:
    they are not duplicates of each other, and the same word positions are removed from all of them.
    Empty input gives empty output.
    """
    period = period or max(2 * window // 3, 1)
    if not 1 <= period <= window:
        raise ValueError("the period must be between 1 and the window's length")
    anchors = _Anchors(window, period, find_difference_cover(period))
    context_col, edge_col, window_col = (
        unique_column_name(documents, name) for name in ("context", "edge", "window")
    )

    docs_with_id = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    anchor_matches = save(
        _find_duplicates(docs_with_id, anchors.sight_anchors), "anchors"
    )
    annotated = documents.join(
        anchor_matches.toDF("doc_id", context_col, edge_col), "doc_id", "left"
    )

    # Both uses of the annotated documents read the same columns, so Spark shuffles them only once.
    column_mapping = {"doc_id": "doc_id", "text": "text", edge_col: "anchors"}
    column_names = (
        column_mapping.get(name, f"other_{i}")
        for i, name in enumerate(annotated.columns)
    )
    window_matches = _find_duplicates(
        annotated.toDF(*column_names), anchors.sight_windows
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans(
        texts: pa.Array, anchor_positions: pa.Array, window_positions: pa.Array
    ) -> pa.Array:
        chunks = (
            (texts[s], anchor_positions[s], window_positions[s])
            for s in iter_text_slices(texts)
        )
        return pa.concat_arrays([anchors.cut(*chunk) for chunk in chunks])

    annotated = annotated.join(
        window_matches.drop("diverging").toDF("doc_id", window_col), "doc_id", "left"
    )
    return with_struct_fields(
        annotated, remove_spans("text", context_col, window_col)
    ).drop(context_col, edge_col, window_col)


def _find_duplicates(
    documents: DataFrame, extract_occurrences: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the positions of ``repeated`` and ``diverging`` occurrences for each ``doc_id``."""

    def combine_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield from map(_to_batch, _compare_occurrences(extract_occurrences(chunk)))

    def reduce_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = np.empty(0, _OCCURRENCE_DTYPE)
        for batch in batches:
            rows = _to_occurrence_array(
                **{name: batch[name].to_numpy() for name in _OCCURRENCE_DTYPE.names}
            )
            is_pending = rows["state"] == _PENDING
            resolved, pending = _compare_occurrences(
                np.concatenate([carryover, rows[is_pending]])
            )
            carryover = pending[pending["key"] == rows["key"][-1]]
            yield from map(_to_batch, (resolved, rows[~is_pending]))

    shuffled_df = documents.mapInArrow(combine_chunks, _OCCURRENCE_SCHEMA).repartition(
        "key"
    )
    resolved_df = shuffled_df.sortWithinPartitions("key").mapInArrow(
        reduce_sorted_batches, _OCCURRENCE_SCHEMA
    )
    repeated, diverging = (
        sort_array(collect_list(when(col("state") == state, col("position"))))
        for state in (_REPEATED, _DIVERGING)
    )
    return resolved_df.groupBy("doc_id").agg(
        repeated.alias("repeated"), diverging.alias("diverging")
    )


def _compare_occurrences(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare the occurrences in one batch and return the (resolved, pending) rows.

    Among rows with the same key and check, all but the earliest are marked repeated. If a key has
    several checks, the earliest row of each is marked diverging. Only two of those stay pending,
    which is enough to detect the divergence in other batches.
    """
    order = np.argsort(rows["key"])
    is_run_start = run_start_mask(rows["key"][order])
    has_unique_key = np.empty(len(rows), bool)
    has_unique_key[order] = is_run_start & np.roll(is_run_start, -1)

    candidates = rows[~has_unique_key]
    candidates = candidates[
        np.lexsort(
            [candidates[name] for name in ("position", "doc_id", "check", "key")]
        )
    ]
    candidates = candidates[
        run_start_mask(*(candidates[name] for name in _OCCURRENCE_DTYPE.names))
    ]
    is_earliest = run_start_mask(candidates["key"], candidates["check"])
    earliest = candidates[is_earliest]
    is_key_start = run_start_mask(earliest["key"])
    repeated = candidates[~is_earliest]
    diverging = earliest[~(is_key_start & np.roll(is_key_start, -1))]
    repeated["state"], diverging["state"] = _REPEATED, _DIVERGING

    # Resolved rows only pass through the shuffle, so key them by document to avoid skew.
    resolved = np.concatenate([repeated, diverging])
    resolved["key"], resolved["check"] = resolved["doc_id"], 0
    return resolved, np.concatenate(
        [rows[has_unique_key], earliest[is_key_start | np.roll(is_key_start, 1)]]
    )


def _to_occurrence_array(**columns: np.ndarray) -> np.ndarray:
    rows = np.zeros(len(columns["key"]), _OCCURRENCE_DTYPE)
    for name, values in columns.items():
        rows[name] = values
    return rows


def _to_batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(rows[name]) for name in _OCCURRENCE_DTYPE.names}
    )


def _flatten_positions(positions: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten position lists into parallel arrays of row indices and positions."""
    rows, _ = enumerate_ranges(pc.list_value_length(positions).fill_null(0).to_numpy())
    return rows, positions.flatten().to_numpy()


def _merge_spans(
    words: TokenizedTexts, text_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans into disjoint spans, sorted by text and start."""
    text_offsets = words.first + np.arange(len(words.first))
    size = len(words.starts) + len(text_offsets)
    is_nonempty = starts < stops
    start_counts, stop_counts = (
        np.bincount((text_offsets[text_idx] + bounds)[is_nonempty], minlength=size)
        for bounds in (starts, stops)
    )
    is_covered = np.cumsum(start_counts - stop_counts) > 0
    starts, stops = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
    return text_idx, starts - text_offsets[text_idx], stops - text_offsets[text_idx]


@dataclass(frozen=True)
class _Anchors:
    """Anchor and window hashing, and removal of the duplicate spans they identify.

    An anchor has ``window - period + 1`` words, so ``period`` windows contain it.
    """

    window: int
    period: int
    cover: tuple[int, ...]

    def sight_anchors(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Hash the anchor (``key``) and its context (``check``) at every cover position."""
        words = TokenizedTexts.of(chunk["text"])
        anchor_length = self.window - self.period + 1
        n_positions = np.where(
            words.counts >= self.window, words.counts - anchor_length + 1, 0
        )
        periods, remainders = np.divmod(n_positions, self.period)
        text_idx, anchor_idx = enumerate_ranges(
            periods * len(self.cover) + np.searchsorted(self.cover, remainders)
        )
        periods, cover_idx = np.divmod(anchor_idx, len(self.cover))
        positions = periods * self.period + np.take(self.cover, cover_idx)

        text_offsets = words.first[text_idx]
        hashes = words.hashes()
        starts, stops = self._context(words, text_idx, positions)
        return _to_occurrence_array(
            key=RollingHash(hashes)(
                text_offsets + positions, text_offsets + positions + anchor_length
            ),
            check=RollingHash(hashes, 1)(text_offsets + starts, text_offsets + stops)
            + (positions - starts),
            doc_id=chunk["doc_id"].to_numpy()[text_idx],
            position=positions,
        )

    def sight_windows(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Compute two hashes for every window that contains one of its text's ``anchors``."""
        has_anchors = pc.greater(pc.list_value_length(chunk["anchors"]), 0)
        chunk = chunk.select(["doc_id", "text", "anchors"]).filter(has_anchors)
        words = TokenizedTexts.of(chunk["text"])
        text_idx, positions = _flatten_positions(chunk["anchors"])
        starts, stops = self._context(words, text_idx, positions)
        text_idx, starts, stops = _merge_spans(
            words, text_idx, starts, stops - self.window + 1
        )
        span_idx, offsets = enumerate_ranges(stops - starts)
        text_idx = text_idx[span_idx]
        positions = starts[span_idx] + offsets

        word_idx = words.first[text_idx] + positions
        hashes = words.hashes()
        key, check = (
            RollingHash(hashes, variant)(word_idx, word_idx + self.window)
            for variant in (0, 1)
        )
        doc_ids = chunk["doc_id"].to_numpy()[text_idx]
        return _to_occurrence_array(
            key=key, check=check, doc_id=doc_ids, position=positions
        )

    def cut(
        self, texts: pa.Array, anchors: pa.ListArray, windows: pa.ListArray
    ) -> pa.StructArray:
        """Remove the given anchors' contexts and the given windows from each text."""
        words = TokenizedTexts.of(texts)
        anchor_rows, anchor_positions = _flatten_positions(anchors)
        window_rows, window_positions = _flatten_positions(windows)
        rows = np.concatenate([anchor_rows, window_rows])
        starts, stops = self._context(
            words, rows, np.concatenate([anchor_positions, window_positions])
        )
        starts[len(anchor_positions) :] = window_positions
        rows, starts, stops = _merge_spans(words, rows, starts, stops)

        text_offsets = words.first[rows]
        byte_starts = words.starts[text_offsets + starts]
        next_word_starts = words.starts.take(text_offsets + stops, mode="clip")
        byte_stops = np.where(
            stops < words.counts[rows], next_word_starts, words.text_stops[rows]
        )
        span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        output_texts = texts.cast(pa.binary()).to_pylist()
        for row in np.unique(rows):
            row_spans = slice(span_offsets[row], span_offsets[row + 1])
            keep_bounds = (words.text_starts[row], *byte_stops[row_spans]), (
                *byte_starts[row_spans],
                words.text_stops[row],
            )
            output_texts[row] = b"".join(
                words.data[start:stop] for start, stop in zip(*keep_bounds, strict=True)
            )

        spans = [starts.astype(np.int32), stops.astype(np.int32)]
        spans = pa.StructArray.from_arrays(spans, ["start", "stop"])
        results = {
            "text": pa.array(output_texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(rows, stops - starts, len(texts)).astype(np.int64),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
        return pa.record_batch(results).to_struct_array()

    def _context(
        self, words: TokenizedTexts, text_idx: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.maximum(positions - (self.period - 1), 0)
        return starts, np.minimum(positions + self.window, words.counts[text_idx])
