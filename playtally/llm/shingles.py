"""Word shingling, MinHash signatures and pairwise similarity between blocks of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.batches import enumerate_ranges, run_start_mask
from playtally.llm.words import RollingHash, TokenizedTexts, mix64

# An LSH band packs four 16-bit MinHash values into one long. Pairs are pruned after every round.
_HASHES_PER_BAND = 4
_HASHES_PER_ROUND = 32
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Shingles:
    """64-bit shingle ``hashes``, including duplicates, with the text index of each in ``texts``.

    Texts with equal 128-bit ``fingerprints`` have the same word sequence.
    """

    hashes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray
    fingerprints: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        text_idx, positions = enumerate_ranges(counts)
        starts = words.first[text_idx] + positions
        word_hashes = words.hashes()
        hashers = [RollingHash(word_hashes, variant) for variant in (0, 1)]
        hashes = hashers[0](
            starts, starts + np.minimum(words.counts, shingle_size)[text_idx]
        )
        fingerprints = tuple(
            hasher(words.first, words.first + words.counts) for hasher in hashers
        )
        return cls(hashes, text_idx, counts, fingerprints)

    def signatures(self, bands: int) -> pa.ListArray:
        """Return each text's MinHash signature as a list of bands, empty if it has no words."""
        has_words = self.counts > 0
        starts = (np.cumsum(self.counts) - self.counts)[has_words]
        mixed_hashes = mix64(self.hashes.view(np.uint64)).astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, bands * _HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
        )
        minhashes = np.empty((len(starts), len(multipliers)), np.uint16)
        permuted = np.empty_like(mixed_hashes)
        for i, multiplier in enumerate(multipliers.astype(np.uint32)):
            np.multiply(mixed_hashes, multiplier, out=permuted)
            minhashes[:, i] = np.minimum.reduceat(permuted, starts)
        offsets = np.cumulative_sum(has_words * bands, include_initial=True)
        return pa.ListArray.from_arrays(offsets, minhashes.view(np.int64).ravel())

    def similarities(self, is_left: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of every (left, right) pair of texts.

        Intersection sizes are the product of two incidence matrices. These only have columns for
        shingles shared by multiple texts, and are built one batch of columns at a time.
        """
        hashes, text_idx = self._sets()
        set_sizes = np.bincount(text_idx, minlength=len(self.counts))

        is_run_start = run_start_mask(hashes)
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        text_idx = text_idx[is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        n_columns = np.count_nonzero(is_run_start[is_shared])
        intersections = np.zeros((is_left.sum(), is_right.sum()))
        for offset in range(0, n_columns, _COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, (offset, offset + _COLUMN_BATCH_SIZE))
            )
            incidence = np.zeros(
                (len(set_sizes), min(n_columns - offset, _COLUMN_BATCH_SIZE)),
                np.float32,
            )
            incidence[text_idx[batch], columns[batch] - offset] = 1
            intersections += incidence[is_left] @ incidence[is_right].T
        return intersections / (
            set_sizes[is_left, None] + set_sizes[is_right] - intersections
        )

    def majority(self) -> np.ndarray:
        """Return the hashes that occur in more than half of the texts, in ascending order."""
        hashes, doc_frequencies = np.unique_counts(self._sets()[0])
        return np.sort(hashes[2 * doc_frequencies > len(self.counts)])

    def similarities_to(self, other_hashes: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity between each text and a set of distinct hashes."""
        hashes, text_idx = self._sets()
        set_sizes = np.bincount(text_idx, minlength=len(self.counts))
        intersections = np.bincount(
            text_idx[np.isin(hashes, other_hashes)], minlength=len(self.counts)
        )
        return intersections / (set_sizes + len(other_hashes) - intersections)

    def _sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (hash, text index) pairs as parallel arrays, sorted by hash."""
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        text_idx = self.texts[order]
        is_run_start = run_start_mask(hashes, text_idx)
        return hashes[is_run_start], text_idx[is_run_start]


@dataclass(frozen=True)
class MinHashPruner:
    """Prunes candidate pairs that have too few cumulative MinHash matches after each round."""

    least_matches: tuple[int, ...]

    @classmethod
    def of(cls, threshold: float, tolerance: float) -> MinHashPruner:
        """Build a pruner with enough rounds for a pair at ``threshold`` to share a band.

        ``tolerance`` is the accepted probability that such a pair shares none.
        """
        band_miss_prob = max(1 - threshold**_HASHES_PER_BAND, tolerance)
        n_hashes = _HASHES_PER_BAND * math.log(tolerance) / math.log(band_miss_prob)
        round_ends = range(
            _HASHES_PER_ROUND,
            math.ceil(n_hashes) + _HASHES_PER_ROUND,
            _HASHES_PER_ROUND,
        )
        return cls(
            tuple(
                int(np.argmax(compute_similarity_posterior(n, threshold) >= tolerance))
                for n in round_ends
            )
        )

    @property
    def bands(self) -> int:
        return len(self.least_matches) * _HASHES_PER_ROUND // _HASHES_PER_BAND

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (left, right) row indices of signature pairs that may reach the threshold.

        A signature is skipped in later rounds once all of its pairs have been pruned.
        """
        left = left.view(np.uint16).T
        right = right.view(np.uint16).T
        rows = np.arange(left.shape[1])
        columns = np.arange(right.shape[1])
        matches = np.zeros((len(rows), len(columns)), np.uint16)
        is_candidate = np.ones(matches.shape, bool)
        for round_idx, min_matches in enumerate(self.least_matches):
            hash_slice = slice(
                round_idx * _HASHES_PER_ROUND, (round_idx + 1) * _HASHES_PER_ROUND
            )
            left_hashes = left[hash_slice].take(rows, 1)
            right_hashes = right[hash_slice].take(columns, 1)
            is_match = left_hashes[:, :, None] == right_hashes[:, None, :]
            matches += is_match.view(np.uint8).sum(axis=0, dtype=np.uint8)
            is_candidate &= matches >= min_matches
            row_mask, column_mask = is_candidate.any(axis=1), is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            matches, is_candidate = (
                arr[row_mask].compress(column_mask, 1)
                for arr in (matches, is_candidate)
            )
        candidate_rows, candidate_columns = np.nonzero(is_candidate)
        return rows[candidate_rows], columns[candidate_columns]


def compute_similarity_posterior(n_hashes: int, threshold: float) -> np.ndarray:
    """Return P(similarity >= threshold) given m of ``n_hashes`` MinHash matches, for each m from 0.

    Under a uniform prior the posterior similarity is Beta(m + 1, n - m + 1). Its upper tail equals
    the probability of at most m successes in n + 1 trials with success probability ``threshold``.
    """
    trials, p = n_hashes + 1, min(threshold, 1 - 1e-6)
    log_pmf = (
        math.log(math.comb(trials, m)) + m * math.log(p) + (trials - m) * math.log1p(-p)
        for m in range(trials)
    )
    return np.cumsum([math.exp(log_prob) for log_prob in log_pmf])
