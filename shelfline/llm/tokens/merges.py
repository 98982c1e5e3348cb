"""Vectorised byte-pair encoding (BPE) merges over batches of short pre-tokens."""

import numpy as np
import pandas as pd

from shelfline.llm.support.arrays import is_run_start, run_starts_to_offsets

NO_SYMBOL = -1

_MERGED_SYMBOL = -2
_NO_MERGE_RANK = 2**62
_POSITION_MASK = 2**32 - 1
# Small enough for a block's arrays to fit in the CPU cache.
_SYMBOLS_PER_BLOCK = 2**16


class MergeRules:
    """BPE merge table, built from rows of four integers: left id, right id, merged id and rank."""

    def __init__(self, rules: np.ndarray):
        left, right, merged, rank = rules.astype(np.int64).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.copy()
        # Looking up a pair with no rule returns -1, which indexes the trailing sentinel.
        self._priority = np.append(rank << 32, _NO_MERGE_RANK)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each sequence until no rule matches, and return the ids and offsets. Sequences must be non-empty."""
        merged = symbols.copy()
        block_offsets = run_starts_to_offsets(
            is_run_start(offsets[:-1] // _SYMBOLS_PER_BLOCK)
        )
        for start, end in zip(block_offsets, block_offsets[1:]):
            block = slice(offsets[start], offsets[end])
            merged[block] = self._merge_block(
                symbols[block], offsets[start : end + 1] - offsets[start]
            )
        remaining_positions = np.flatnonzero(merged != _MERGED_SYMBOL)
        return merged[remaining_positions].astype(np.uint32), np.searchsorted(
            remaining_positions, offsets
        )

    def _merge_block(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Repeatedly merge the lowest-rank pair of every unfinished sequence, taking the leftmost on ties.

        The merged symbol replaces the pair's left symbol. Each sequence is a doubly linked list, with one shared
        sentinel at both ends.
        """
        sentinel = len(symbols)
        symbols = np.append(symbols.astype(np.int64), NO_SYMBOL)
        prev_pos = np.arange(-1, sentinel)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos[offsets] = next_pos[offsets - 1] = sentinel
        rule_ids, priorities = np.empty((2, sentinel + 1), np.int64)

        active_starts = offsets[:-1]
        changed = np.arange(sentinel + 1)
        while len(active_starts):
            rule_ids[changed] = matched_rules = self._pairs.get_indexer(
                symbols[changed] << 32 | symbols[next_pos[changed]]
            )
            priorities[changed] = self._priority[matched_rules] | changed
            best_priority = np.minimum.reduceat(priorities, active_starts)
            active_starts = active_starts[best_priority < _NO_MERGE_RANK]
            left = best_priority[best_priority < _NO_MERGE_RANK] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                self._merged[rule_ids[left]],
                _MERGED_SYMBOL,
                _NO_MERGE_RANK,
            )
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            changed = np.concatenate([left, prev_pos[left]])
        return symbols[:sentinel]
