"""Vectorised byte-pair encoding (BPE) merges over many words, using an index of pair positions."""

from __future__ import annotations

import heapq

import numpy as np

_TOMBSTONE = -1
_PAIRS_PER_BATCH = 2**18


class Merges:
    """BPE merge rules as `(left, right, merged)` token ids. A rule's rank is its list index."""

    def __init__(self, rules: np.ndarray, vocab_size: int) -> None:
        self.rules = rules
        self.word_break = vocab_size
        """Sentinel id that separates words and is not used by any rule."""
        producer_ranks = np.full(vocab_size, -1)
        np.maximum.at(producer_ranks, rules[:, 2], np.arange(len(rules)))
        if (producer_ranks[rules[:, :2]] >= np.arange(len(rules))[:, None]).any():
            raise ValueError("a merge uses a token that a later merge makes")
        pair_keys = np.append(
            self._pairs(rules[:, 0], rules[:, 1]), np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(pair_keys)
        self._known = pair_keys[self._ranks]

    def ranks(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the pairs that have a merge rule."""
        pair_keys = self._pairs(left, right)
        positions = self._known.searchsorted(pair_keys)
        matches = (self._known[positions] == pair_keys).nonzero()[0]
        return matches, self._ranks[positions[matches]]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self.word_break + 1) + right


class PairIndex:
    """A doubly linked list of symbols, with an index of each mergeable pair's start positions.

    `symbols` must begin and end with a word break. Words are never rescanned, so the cost is
    proportional to the number of merges applied, plus one step per rank that occurs.
    """

    def __init__(self, symbols: np.ndarray, merges: Merges) -> None:
        self._symbols = symbols.copy()
        self._merges = merges
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols) - 1)
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for batch_start in range(0, len(symbols), _PAIRS_PER_BATCH):
            self._record(
                np.arange(
                    batch_start, min(batch_start + _PAIRS_PER_BATCH, len(symbols) - 1)
                )
            )

    def merged(self) -> np.ndarray:
        """Apply pending merges in ascending rank order and return the remaining symbols."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            self._apply(
                np.concatenate(self._occurrences.pop(rank)), *self._merges.rules[rank]
            )
        return self._symbols[self._symbols != _TOMBSTONE]

    def _apply(self, starts: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols = self._symbols
        # Lazy deletion: entries go stale when a neighbour merges and are only filtered out here.
        starts = starts[
            (symbols[starts] == left) & (symbols[self._next[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.unique(starts))
        right_positions = self._next[starts]
        successors = self._next[right_positions]
        symbols[starts], symbols[right_positions] = merged, _TOMBSTONE
        self._next[starts], self._previous[successors] = successors, starts
        self._record(np.concatenate([self._previous[starts], starts]))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs such as `aaaaa`, keeping every other one from the left."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self._next[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _record(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs that begin at `starts` by rank."""
        matches, ranks = self._merges.ranks(
            self._symbols[starts], self._symbols[self._next[starts]]
        )
        if not len(matches):
            return
        entries = ranks << 40 | starts[matches]
        entries.sort()
        ranks = entries >> 40
        starts = entries & (2**40 - 1)
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, group_start, group_end in zip(
            ranks[group_starts].tolist(), group_starts, [*group_starts[1:], len(ranks)]
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._occurrences[rank].append(starts[group_start:group_end])
