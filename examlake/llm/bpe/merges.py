"""Vectorized BPE: tokenize greedily, verify the result, and fall back to exact merging for words that fail.

A token sequence is the BPE encoding of its text if and only if every token and every adjacent pair of
tokens is the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A cheap candidate tokenization can therefore be verified by checking only adjacent pairs.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from examlake.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array

NO_MERGE_RANK = np.iinfo(np.int32).max

# Vectorized merging is quadratic in word length, so longer words use a heap instead.
LONG_WORD_THRESHOLD = 64


class MergeTable:
    """BPE merge rules for a vocabulary. Words are ragged arrays of symbols (single-byte token ids)."""

    def __init__(self, merges: np.ndarray, n_ids: int):
        """Build the table from ``merges``: (left, right, merged) ids in rank order, as produced by training."""
        self.n_ids = n_ids
        self.left, self.right, self.merged = (
            np.ascontiguousarray(ids, np.int32) for ids in merges.reshape(-1, 3).T
        )
        ranks = np.arange(len(self.merged), dtype=np.int32)
        self.pairs = pd.Index(self._keys(self.left, self.right))
        self.made_at = np.full(n_ids, -1, np.int32)
        self.made_at[self.merged] = ranks
        max_input_ranks = np.maximum(self.made_at[self.left], self.made_at[self.right])
        if (self.made_at[self.merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError("Every merge must make a new token out of earlier ones.")
        self._build_trie()

    def _keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * self.n_ids + second

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(self._keys(left, right))
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def _build_trie(self) -> None:
        """Build a trie of the tokens whose text encodes back to the same token. Edge ``i`` leads to node ``i + 1``."""
        symbols_by_token = {
            symbol: (symbol,) for symbol in np.flatnonzero(self.made_at < 0).tolist()
        }
        is_valid = self.compatible(
            self.left, self.right, until=np.arange(len(self.merged))
        )
        for left, right, merged in np.column_stack(
            [self.left, self.right, self.merged]
        )[is_valid].tolist():
            if left in symbols_by_token and right in symbols_by_token:
                symbols_by_token[merged] = (
                    symbols_by_token[left] + symbols_by_token[right]
                )
        edges, terminal_nodes = {}, []
        for symbols in symbols_by_token.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self.n_ids + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self.edges = pd.Index(np.fromiter(edges, np.int64))
        self.token_at = np.full(len(edges) + 1, -1, np.int32)
        self.token_at[terminal_nodes] = list(symbols_by_token)
        self.width = np.zeros(self.n_ids, np.int32)
        self.width[list(symbols_by_token)] = [
            len(symbols) for symbols in symbols_by_token.values()
        ]

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        tokens, counts = self.propose(symbols, lengths)
        failed = self.failing_words(tokens, counts)
        starts = lengths_to_offsets(lengths)[:-1]
        encodings = [to_list_array(tokens, counts)]
        take_indices = np.arange(len(lengths))
        is_long = lengths[failed] > LONG_WORD_THRESHOLD
        for word_ids, merge_fn in (
            (failed[~is_long], self._merge_side_by_side),
            (failed[is_long], self._merge_by_heap),
        ):
            if len(word_ids):
                take_indices[word_ids] = sum(map(len, encodings)) + np.arange(
                    len(word_ids)
                )
                encodings.append(
                    merge_fn(
                        symbols[concat_ranges(starts[word_ids], lengths[word_ids])],
                        lengths[word_ids],
                    )
                )
        return pa.concat_arrays(encodings).take(take_indices)

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match. Return the tokens and the token count per word."""
        offsets = lengths_to_offsets(lengths)
        longest = self._longest_matches(
            symbols, np.repeat(offsets[1:], lengths) - np.arange(len(symbols))
        )
        is_start = np.zeros(len(symbols), bool)
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            is_start[positions] = True
            positions = positions + self.width[longest[positions]]
            active = positions < ends
            positions, ends = positions[active], ends[active]
        return longest[is_start], np.diff(lengths_to_offsets(is_start)[offsets])

    def _longest_matches(
        self, symbols: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Return the longest token at each position that fits within the ``remaining`` symbols of its word."""
        longest = symbols.copy()
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(positions):
            nodes = (
                self.edges.get_indexer(self._keys(nodes, symbols[positions + depth]))
                + 1
            )
            depth += 1
            tokens = self.token_at[nodes]
            matched = np.flatnonzero(tokens >= 0)
            longest[positions[matched]] = tokens[matched]
            active = np.flatnonzero((nodes > 0) & (remaining[positions] > depth))
            positions = positions[active]
            nodes = nodes[active]
        return longest

    def failing_words(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposed tokens include an incompatible adjacent pair."""
        word_ids = np.repeat(np.arange(len(counts)), counts)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        pair_codes, pairs = pd.factorize(
            self._keys(tokens[pair_starts], tokens[pair_starts + 1])
        )
        is_compatible = self.compatible(
            *np.divmod(pairs, self.n_ids), until=np.full(len(pairs), NO_MERGE_RANK)
        )
        return pd.unique(word_ids[pair_starts[~is_compatible[pair_codes]]])

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray
    ) -> np.ndarray:
        """Return True where no merge ranked below ``until`` would cross the boundary between ``left`` and ``right``.

        Undoes the merges that produced the two tokens in reverse rank order. At each step, the tokens on either side
        of the boundary must not have an earlier merge with each other. Rank ties go to the leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        indices = np.arange(len(left))
        while len(indices):
            crosses_boundary = self._ranks(left, right) < until
            is_compatible[indices[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self.made_at[left], self.made_at[right]) >= 0
            )
            indices = indices[active]
            left = left[active]
            right = right[active]
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            undo_left = left_rank > right_rank
            until = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.right[left_rank], left)
            right = np.where(undo_left, right, self.left[right_rank])
        return is_compatible

    def _merge_side_by_side(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        """Run exact BPE, vectorized across words. Each pass applies the lowest-ranked merge left in each word."""
        word_ids = np.arange(len(lengths))
        encodings = []
        finished_word_ids = []
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), NO_MERGE_RANK)
        while len(word_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            active = best_merges >> 32 < NO_MERGE_RANK
            keep = np.repeat(active, lengths)
            encodings.append(to_list_array(symbols[~keep], lengths[~active]))
            finished_word_ids.append(word_ids[~active])

            positions = best_merges[active] & 0xFFFFFFFF
            symbols[positions] = self.merged[best_merges[active] >> 32]
            keep[positions + 1] = False
            symbols = symbols[keep]
            ranks = ranks[keep]
            word_ids = word_ids[active]
            lengths = lengths[active] - 1
            positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][active]
            changed = np.concatenate(
                [positions[positions > 0] - 1, positions[positions < len(symbols) - 1]]
            )
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return pa.concat_arrays(encodings).take(
            np.argsort(np.concatenate(finished_word_ids))
        )

    def _merge_by_heap(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Run exact BPE one word at a time using a heap, in O(n log n)."""
        pair_ranks = {
            pair: rank
            for rank, pair in enumerate(
                zip(self.left.tolist(), self.right.tolist(), strict=True)
            )
        }
        merged = self.merged.tolist()
        words = to_list_array(symbols, lengths).to_pylist()
        return pa.array(
            [_merge_word(word, pair_ranks, merged) for word in words],
            pa.list_(pa.int32()),
        )


def _merge_word(
    symbols: list[int], pair_ranks: dict[tuple[int, int], int], merged: list[int]
) -> list[int]:
    tokens = [None, *symbols, None]
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))

    def get_rank(pos: int) -> int | None:
        return pair_ranks.get((tokens[pos], tokens[next_pos[pos]]))

    heap = sorted(
        (rank, pos)
        for pos in range(1, len(symbols))
        if (rank := get_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_rank(pos) != rank:
            continue
        tokens[pos], tokens[next_pos[pos]] = merged[rank], None
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for neighbour in (prev_pos[pos], pos):
            if (rank := get_rank(neighbour)) is not None:
                heapq.heappush(heap, (rank, neighbour))
    return [token for token in tokens if token is not None]
