"""An FM-index (Ferragina and Manzini, 2000) over a single shard, with vectorised batch queries.

The index stores neither the text nor its suffix array. The Burrows-Wheeler transform (BWT) and the document id
of each suffix are stored as wavelet trees, using 1.5 bits per symbol per level.
"""

from __future__ import annotations

import numpy as np

from ridelake.llm.arrays import lengths_to_offsets, ranges, run_start_mask

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        cumulative_ones = lengths_to_offsets(np.bitwise_count(self.words))
        self.ones_before = cumulative_ones[:-1].astype(np.int32)
        self.zeros = len(bits) - int(cumulative_ones[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self.ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A wavelet tree over small integers, with the nodes of each level concatenated into one bit vector.

    Each column of ``bounds`` is a range of positions, with the start in row 0 and the end in row 1.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.levels: list[tuple[int, BitVector]] = []
        for level in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = values & (1 << level) != 0
            self.levels.append((1 << level, BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Map positions to each value's leaf, returning the leaf's start offset plus the value's rank."""
        for bit, vector in self.levels:
            ones = vector.rank(bounds)
            bounds = np.where(values & bit, vector.zeros + ones, bounds - ones)
        return bounds

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for bit, vector in self.levels:
            ones = vector.rank(bounds)
            zeros = bounds - ones
            all_ones = zeros[0] == zeros[1]
            min_values += all_ones * bit
            bounds = np.where(all_ones, vector.zeros + ones, zeros)
        return min_values


def suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    span = 1
    base = max(len(ranks), int(ranks.max(initial=0)) + 1)
    while True:
        keys = ranks * base
        keys[:-span] += ranks[span:]
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        if is_run_start.all():
            return order
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(is_run_start) - 1
        span *= 2


class FMIndex:
    """An FM-index over passages of non-negative integer symbols, each tagged with its document id."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, passage_doc_ids: np.ndarray
    ) -> None:
        n_passages = len(offsets) - 1
        # End each passage with a unique separator that sorts before all symbols, so matches cannot span passages.
        text = np.insert(
            symbols.astype(np.int64) + n_passages, offsets[1:], np.arange(n_passages)
        )
        suffixes = suffix_array(text)
        bwt = np.maximum(text[suffixes - 1] - n_passages + 1, 0).astype(np.int32)
        self.size = len(text)
        self.transform = WaveletTree(bwt)
        self.owners = WaveletTree(
            np.repeat(passage_doc_ids.astype(np.int32), np.diff(offsets) + 1)[suffixes]
        )
        symbol_offsets = lengths_to_offsets(np.bincount(bwt))[:-1]
        self.leaf_to_suffix = symbol_offsets - self.transform.descend(
            np.arange(len(symbol_offsets)), np.zeros_like(symbol_offsets)
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_id_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each query ``symbols[start:end]``.

        A match counts only if its document id is less than the query's entry in ``doc_id_limits``.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(ends > starts)
        bounds = np.tile([[0], [self.size]], len(active))
        while len(active):
            position = ends[active] - lengths[active] - 1
            symbol = symbols[position] + 1
            bounds = self.transform.descend(symbol, bounds) + self.leaf_to_suffix.take(
                symbol, mode="clip"
            )
            matched = (bounds[0] < bounds[1]) & (symbol < len(self.leaf_to_suffix))
            matched[matched] = (
                self.owners.minimum(bounds.compress(matched, axis=1))
                < doc_id_limits[active[matched]]
            )
            lengths[active[matched]] += 1
            can_extend = matched & (position > starts[active])
            active = active[can_extend]
            bounds = bounds.compress(can_extend, axis=1)
        return lengths

    def long_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_id_limits: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query, start, end)`` intervals covering all matches of at least ``min_length``, sorted by query.

        Each query's longest matching suffix is found first, so only windows that start before it need checking.
        """
        suffix_lengths = self.matching_statistics(symbols, starts, ends, doc_id_limits)
        window_counts = np.maximum(
            np.minimum(ends - suffix_lengths, ends - min_length) - starts, 0
        )
        window_queries = np.repeat(np.arange(len(ends)), window_counts)
        window_ends = ranges(starts + min_length, window_counts)
        lengths = np.concatenate(
            [
                suffix_lengths,
                self.matching_statistics(
                    symbols,
                    starts[window_queries],
                    window_ends,
                    doc_id_limits[window_queries],
                ),
            ]
        )
        query_ids = np.concatenate([np.arange(len(ends)), window_queries])
        match_ends = np.concatenate([ends, window_ends])
        match_idx = np.flatnonzero(lengths >= min_length)
        match_idx = match_idx[np.argsort(query_ids[match_idx], kind="stable")]
        return (
            query_ids[match_idx],
            match_ends[match_idx] - lengths[match_idx],
            match_ends[match_idx],
        )
