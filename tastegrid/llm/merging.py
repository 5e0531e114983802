"""Vectorized byte-pair encoding (BPE) merges on ragged NumPy arrays.

Each iteration applies the lowest-ranked merge of every word at once. Words with no merges left are
removed from the working set, and only the pairs adjacent to a merge are looked up again.

A word needs one iteration per merge rank it uses, which can be thousands for a long word. Long
words are therefore split first at boundaries no merge can cross, and each segment is merged
independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.ragged import lengths_to_offsets, row_indices, row_sums, find_runs
from tastegrid.operators.components import union_sets

_NO_PAIR = np.iinfo(np.int32).max
_JUST_MERGED = -1
_LONG_WORD_THRESHOLD = 64


@dataclass(frozen=True)
class _MergeBoundaries:
    """Tracks which adjacent symbols may merge, either directly or after other merges.

    A merged symbol inherits the `ending` class of its right part and the `beginning` class of its
    left part. The classes on either side of a boundary therefore never change, and a merge can
    cross it only if that pair of classes is in `joinable`.
    """

    ending: np.ndarray
    beginning: np.ndarray
    joinable: np.ndarray

    @classmethod
    def of(
        cls, left: np.ndarray, right: np.ndarray, merged: np.ndarray
    ) -> _MergeBoundaries:
        # The last entry is a sentinel for all symbol ids above those in the merge rules.
        size = np.max([left, right, merged], initial=0) + 2
        ending, beginning = (
            union_sets(np.arange(size), merged, part) for part in (right, left)
        )
        return cls(ending, beginning, np.unique(ending[left] << 32 | beginning[right]))

    def lasting(self, positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the `positions` whose symbol can never merge with the preceding one."""
        left_class = self.ending.take(symbols[positions - 1], mode="clip")
        right_class = self.beginning.take(symbols[positions], mode="clip")
        return positions[~np.isin(left_class << 32 | right_class, self.joinable)]


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup table: sorted symbol `pairs`, their `ranks`, and the merged symbol per rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    everywhere: np.ndarray
    seams: _MergeBoundaries

    @classmethod
    def from_rules(cls, rules: Sequence[tuple[int, int, int]]) -> MergeTable:
        """Build a table from (left, right, merged) symbol triples in rank order."""
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(left), dtype=np.int32)
        # A merge can be applied to all occurrences in a word at once, unless the new symbol is part
        # of a lower-ranked merge, which would have to be applied in between.
        min_rank = np.full(np.max([left, right, merged], initial=0) + 1, _NO_PAIR)
        np.minimum.at(min_rank, left, ranks)
        np.minimum.at(min_rank, right, ranks)
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        order = np.argsort(pairs, kind="stable").astype(np.int32)
        can_merge_all = min_rank[merged] > ranks
        boundaries = _MergeBoundaries.of(left, right, merged)
        return cls(
            pairs[order], order, merged.astype(np.int32), can_merge_all, boundaries
        )

    def _ranks_at(
        self, pos: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        next_pos = np.minimum(pos + 1, len(symbols) - 1)
        pairs = symbols[pos].astype(np.int64) << 32 | symbols[next_pos]
        indices = np.searchsorted(self.pairs, pairs)
        can_merge = (
            (self.pairs[indices] == pairs)
            & (word_ids[pos] == word_ids[next_pos])
            & (pos < next_pos)
        )
        return np.where(can_merge, self.ranks[indices], _NO_PAIR)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words of the given lengths, returning the new symbols and lengths."""
        offsets = lengths_to_offsets(lengths)
        in_long_words = np.repeat(lengths > _LONG_WORD_THRESHOLD, lengths)
        boundaries = self.seams.lasting(np.flatnonzero(in_long_words), symbols)
        segment_offsets = np.sort(np.concatenate([offsets, boundaries]))
        merged_symbols, segment_lengths = self._merge(symbols, np.diff(segment_offsets))
        return merged_symbols, row_sums(
            segment_lengths, np.searchsorted(segment_offsets, offsets)
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols = symbols.astype(np.int32)
        word_ids = row_indices(lengths)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(word_ids[:0], symbols[:0])]
        while len(symbols):
            starts, sizes = find_runs(word_ids)
            min_rank = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_rank != _NO_PAIR
            finished.append((word_ids[~is_active], symbols[~is_active]))

            pos = np.flatnonzero((ranks == min_rank) & is_active)
            # Matches overlap in a run such as "aaaa", so only every second one is merged.
            run_start = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
            )
            is_leftmost = np.diff(word_ids[pos], prepend=-1) != 0
            pos = pos[
                ((pos - run_start) % 2 == 0)
                & (is_leftmost | self.everywhere[ranks[pos]])
            ]
            symbols[pos] = self.products[ranks[pos]]
            ranks[pos], is_active[pos + 1] = _JUST_MERGED, False
            active_pos = np.flatnonzero(is_active)
            symbols = symbols[active_pos]
            word_ids = word_ids[active_pos]
            ranks = ranks[active_pos]

            merged_pos = np.flatnonzero(ranks == _JUST_MERGED)
            stale_pos = np.concatenate([np.maximum(merged_pos - 1, 0), merged_pos])
            ranks[stale_pos] = self._ranks_at(stale_pos, symbols, word_ids)
        word_ids, symbols = map(np.concatenate, zip(*finished))
        return symbols[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=len(lengths)
        )


register_pickle_by_value(__name__)
