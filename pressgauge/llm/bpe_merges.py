"""Vectorised byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the correct BPE encoding if and only if each token and each adjacent pair re-encodes to itself
in isolation (Berglund and van der Merwe, 2023). Greedy longest match therefore proposes tokens for a batch of words,
all pairs are validated together, and only words with an invalid pair fall back to step-by-step merging.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from pressgauge.llm.tasks import get_bytes_and_offsets, lengths_to_offsets

# Byte-level tokenizers map printable bytes to themselves and all others to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_TO_CHAR = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

_NOT_FOUND = np.iinfo(np.int32).max

# Vectorised merging is quadratic in word length, so longer words use a priority queue.
_SHORT_WORD_BYTES = 64


class _PairLookup:
    """A vectorised lookup from integer pairs to integers. Missing pairs map to ``_NOT_FOUND``."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        self._keys = pd.Index(
            [first << 32 | second for first, second in entries], np.int64
        )
        self._values = np.array([*entries.values(), _NOT_FOUND], np.int64)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(first << 32 | second)]


class MergeTable:
    """The vocabulary and ranked merges of a byte-level BPE model, given as in a ``tokenizers`` JSON file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        self._rank_of_pair = _PairLookup(self._ranks)

        # For each token, the rank of the merge that produces it (-1 for a base symbol) and its left and right parts.
        self._made_at, self._left, self._right = np.full(
            (3, max(vocab.values()) + 1), -1
        )
        self._made_at[self._results] = np.arange(len(pairs))
        self._left[self._results] = [vocab[left] for left, _ in pairs]
        self._right[self._results] = [vocab[right] for _, right in pairs]
        max_part_rank = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )[self._results]
        if (
            len(set(self._results)) < len(pairs)
            or (max_part_rank >= np.arange(len(pairs))).any()
        ):
            raise ValueError(
                "each token must come from one merge, ranked after those of its parts"
            )

        self._inner_symbol = np.array([vocab[char] for char in BYTE_TO_CHAR])
        self._final_symbol = np.array(
            [vocab[char + word_suffix] for char in BYTE_TO_CHAR]
        )
        self._build_trie({*self._inner_symbol.tolist(), *self._final_symbol.tolist()})

    def _build_trie(self, symbols: set[int]) -> None:
        """Build a trie of the tokens that re-encode to themselves, since no others can appear in an encoding."""
        merged_ids = self._results
        is_reachable = self._compatible(
            self._left[merged_ids], self._right[merged_ids], self._made_at[merged_ids]
        )
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for (left, right), rank in self._ranks.items():
            if is_reachable[rank] and left in token_symbols and right in token_symbols:
                token_symbols[merged_ids.item(rank)] = (
                    token_symbols[left] + token_symbols[right]
                )
        children, node_to_token = {}, {}
        for token, sequence in token_symbols.items():
            node = 0
            for symbol in sequence:
                node = children.setdefault((node, symbol), len(children) + 1)
            node_to_token[node] = token
        self._child = _PairLookup(children)
        self._token_at = np.full(len(children) + 1, -1)
        self._token_at[list(node_to_token)] = list(node_to_token.values())

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word as a list of token ids. Words must be non-empty byte strings."""
        tokens, word_idx = self.propose(*self.symbols(words))
        failed_idx = self.failing_words(tokens, word_idx)
        is_short = (
            np.diff(get_bytes_and_offsets(words)[1])[failed_idx] <= _SHORT_WORD_BYTES
        )
        short_idx = failed_idx[is_short]
        long_idx = failed_idx[~is_short]

        proposed = _group_tokens_by_word(tokens, word_idx, len(words))
        merged_short = _group_tokens_by_word(
            *self._merge_side_by_side(*self.symbols(words.take(short_idx))),
            len(short_idx),
        )
        merged_long = [
            self._merge_by_queue(self.symbols(words[index : index + 1])[0].tolist())
            for index in long_idx
        ]
        take_indices = np.arange(len(words))
        take_indices[np.append(short_idx, long_idx)] = len(words) + np.arange(
            len(failed_idx)
        )
        return pa.concat_arrays(
            [proposed, merged_short, pa.array(merged_long, proposed.type)]
        ).take(take_indices)

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the base symbols of all words, and the word offsets into it."""
        data, offsets = get_bytes_and_offsets(words)
        symbols = self._inner_symbol[data]
        symbols[offsets[1:] - 1] = self._final_symbol[data[offsets[1:] - 1]]
        return symbols, offsets

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, returning the tokens and the word index of each."""
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        word_end = offsets[1:][word_idx]
        start = np.arange(len(symbols))
        longest_match = symbols.copy()
        match_end = start + 1
        node, pos = np.zeros_like(start), start
        while len(start):
            node, pos = self._child(node, symbols[pos]), pos + 1
            start, node, pos = (
                values[node != _NOT_FOUND] for values in (start, node, pos)
            )
            token = self._token_at[node]
            longest_match[start[token >= 0]], match_end[start[token >= 0]] = (
                token[token >= 0],
                pos[token >= 0],
            )
            start, node, pos = (
                values[pos < word_end[start]] for values in (start, node, pos)
            )

        is_token_start = np.zeros(len(symbols), bool)
        start = offsets[:-1]
        while len(start):
            is_token_start[start] = True
            start = match_end[start[match_end[start] < word_end[start]]]
        return longest_match[is_token_start], word_idx[is_token_start]

    def failing_words(self, tokens: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposed tokens contain an incompatible adjacent pair."""
        left_pos = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_compatible = self._compatible(
            tokens[left_pos], tokens[left_pos + 1], np.full(len(left_pos), _NOT_FOUND)
        )
        return np.unique(word_idx[left_pos[~is_compatible]])

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``rank_limit`` would cross the token boundary.

        Merges next to the boundary are undone in reverse order. The two tokens that become adjacent must have no merge
        that takes precedence over the one just undone. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses_boundary = self._rank_of_pair(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            can_split = ~crosses_boundary & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pair_idx = pair_idx[can_split]
            left = left[can_split]
            right = right[can_split]
            undo_left = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(
                undo_left, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def _merge_side_by_side(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE on all words at once. Each step applies every word's lowest-ranked, leftmost merge, if any."""
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = -1
        # Each key packs the rank of the merge with the next token above the position, so the minimum is applied first.
        no_merge = np.int64(_NOT_FOUND) << 32
        merge_keys = np.full(len(tokens), no_merge)
        changed = positions
        while len(changed):
            changed = changed[next_pos[changed] >= 0]
            merge_keys[changed] = (
                self._rank_of_pair(tokens[changed], tokens[next_pos[changed]]) << 32
                | changed
            )
            min_keys = np.minimum.reduceat(merge_keys, offsets[:-1])
            rank, pos = np.divmod(min_keys[min_keys < no_merge], 1 << 32)
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos], next_pos[pos] = (
                self._results[rank],
                -1,
                next_pos[right_pos],
            )
            merge_keys[pos] = merge_keys[right_pos] = no_merge
            pos_with_next = pos[next_pos[pos] >= 0]
            prev_pos[next_pos[pos_with_next]] = pos_with_next
            changed = np.append(pos, prev_pos[pos][prev_pos[pos] >= 0])
        return (
            tokens[tokens >= 0],
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[tokens >= 0],
        )

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        """Run exact BPE on a single word in O(n log n) using a priority queue."""
        # The trailing None is a sentinel neighbour for both ends of the word.
        tokens = [*symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens) + 1))
        ranks = self._ranks
        queue = [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in ranks
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            right_pos = next_pos[pos]
            if ranks.get((tokens[pos], tokens[right_pos])) == rank:
                tokens[pos], tokens[right_pos] = self._results.item(rank), None
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                for left_pos in (prev_pos[pos], pos):
                    if (
                        left_pos >= 0
                        and (pair := (tokens[left_pos], tokens[next_pos[left_pos]]))
                        in ranks
                    ):
                        heapq.heappush(queue, (ranks[pair], left_pos))
        return [token for token in tokens if token is not None]


def _group_tokens_by_word(
    tokens: np.ndarray, word_idx: np.ndarray, n_words: int
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(word_idx, minlength=n_words)),
        tokens.astype(np.int32),
    )
