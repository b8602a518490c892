"""Re-Pair grammar compression (Larsson and Moffat 2000) for token ID sequences, with random access.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols (nonterminals). Each round replaces
many of the most frequent pairs at once, so a few vectorized passes do the work of thousands of single replacements.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from moodmill.arrays import lengths_to_offsets

DEFAULT_ROUNDS = 5
# A rule is stored as two symbols and a length, so it only saves space if used at least this many times.
MIN_PAIR_COUNT = 5
FEWEST_RULES, MOST_RULES = 2**12, 2**16
SYMBOLS_PER_INDEX_ENTRY = 256
PAIRS_PER_STEP = 2**16
# Fibonacci hashing multiplier for pairs: an odd number close to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A compressed sequence. Symbols below `n_terminals` are token IDs; symbol `n_terminals + r` refers to rule `r`.

    Rule `r` is the symbol pair `rules[r]` and expands to `lengths[r]` token IDs. `marks` is a sparse index holding
    the uncompressed offset of every `SYMBOLS_PER_INDEX_ENTRY`-th symbol, followed by the total token count.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    @classmethod
    def compress(
        cls, ids: np.ndarray, n_terminals: int, rounds: int = DEFAULT_ROUNDS
    ) -> Grammar:
        """Compress token IDs, using 16-bit symbols if that leaves room for `FEWEST_RULES` rules, else 32-bit."""
        symbol_dtype = np.dtype("<u2" if n_terminals + FEWEST_RULES <= 2**16 else "<u4")
        max_symbols = min(n_terminals + MOST_RULES, np.iinfo(symbol_dtype).max + 1)
        symbols = ids.astype(symbol_dtype)
        rules = np.empty((0, 2), symbol_dtype)
        expanded_lengths = np.ones(n_terminals, dtype=np.uint32)
        for rounds_left in range(rounds, 0, -1):
            symbols, new_rules = _replace_pairs(
                symbols,
                len(expanded_lengths),
                (max_symbols - len(expanded_lengths)) // rounds_left,
            )
            if not len(new_rules):
                break
            rules = np.vstack([rules, new_rules])
            expanded_lengths = np.append(
                expanded_lengths,
                expanded_lengths[new_rules].sum(axis=1, dtype=np.uint32),
            )
        block_lengths = np.add.reduceat(
            expanded_lengths.take(symbols),
            np.arange(0, len(symbols), SYMBOLS_PER_INDEX_ENTRY),
            dtype=np.int64,
        )
        return cls(
            n_terminals,
            rules,
            expanded_lengths[n_terminals:],
            symbols,
            lengths_to_offsets(block_lengths),
        )

    @property
    def n_ids(self) -> int:
        return int(self.marks[-1])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token IDs in the range [`start`, `stop`), expanding only the symbols that overlap it."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"Cannot decode {start} to {stop} of {self.n_ids} ids")
        start_block = self.marks.searchsorted(start, side="right") - 1
        stop_block = self.marks.searchsorted(stop)
        symbols = self.symbols[
            start_block * SYMBOLS_PER_INDEX_ENTRY : stop_block * SYMBOLS_PER_INDEX_ENTRY
        ]
        offsets = self.marks[start_block] + lengths_to_offsets(self._sizes(symbols))
        first = offsets.searchsorted(start, side="right") - 1
        last = offsets.searchsorted(stop)

        ids = np.zeros(offsets[last] - offsets[first], dtype=self.symbols.dtype)
        ids[offsets[first:last] - offsets[first]] = symbols[first:last]
        while len(pending := np.flatnonzero(ids >= self.n_terminals)):
            left, right = self.rules.take(ids[pending] - self.n_terminals, axis=0).T
            ids[pending], ids[pending + self._sizes(left)] = left, right
        return ids[start - offsets[first] : stop - offsets[first]]

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of token IDs that each symbol expands to."""
        return np.append(1, self.lengths).take(
            np.maximum(symbols, self.n_terminals - 1) - (self.n_terminals - 1)
        )


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement round and return the shortened sequence and the new rules, numbered from `next_symbol`."""
    symbol_bytes = symbols.itemsize
    pairs = np.ndarray(
        max(len(symbols) - 1, 0),
        f"<u{2 * symbol_bytes}",
        symbols,
        strides=(symbol_bytes,),
    ).copy()
    frequent_pairs = _most_frequent_pairs(pairs, max_rules)
    ranks = _rank_pairs(pairs, frequent_pairs)
    positions = _select_non_overlapping(ranks, len(frequent_pairs))

    selected_ranks = ranks[positions]
    meets_min_count = (
        np.bincount(selected_ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_COUNT
    )
    positions = positions[meets_min_count[selected_ranks]]
    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), dtype=bool)
    replaced[positions], keep_mask[positions + 1] = (
        next_symbol - 1 + meets_min_count.cumsum()
    )[ranks[positions]], False
    return replaced.compress(keep_mask), frequent_pairs[meets_min_count].view(
        symbols.dtype
    ).reshape(-1, 2)


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to `limit` pairs occurring at least `MIN_PAIR_COUNT` times, by descending count and then by value."""
    values, counts = np.unique(pairs, return_counts=True)
    frequent_indices = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    return values[
        frequent_indices[np.argsort(-counts[frequent_indices], kind="stable")[:limit]]
    ]


def _rank_pairs(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in `frequent_pairs`, or `len(frequent_pairs)` if it is absent.

    On a hash collision between two frequent pairs, the rarer one is treated as absent and deferred to the next round.
    """
    hash_bits = len(frequent_pairs).bit_length() + 6
    pair_bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(HASH_MULTIPLIER >> (64 - pair_bits))
    hash_table = np.full(
        2**hash_bits,
        len(frequent_pairs),
        dtype=np.min_scalar_type(2 * len(frequent_pairs) + 1),
    )
    np.minimum.at(
        hash_table,
        frequent_pairs * multiplier >> (pair_bits - hash_bits),
        np.arange(len(frequent_pairs), dtype=hash_table.dtype),
    )
    ranks = np.empty(len(pairs), dtype=hash_table.dtype)
    pair_by_rank = np.append(frequent_pairs, pairs.dtype.type(0))
    for start in range(0, len(pairs), PAIRS_PER_STEP):
        chunk = pairs[start : start + PAIRS_PER_STEP]
        candidate_ranks = hash_table.take(
            (chunk * multiplier >> (pair_bits - hash_bits)).astype(np.intp)
        )
        is_miss = pair_by_rank.take(candidate_ranks) != chunk
        ranks[start : start + PAIRS_PER_STEP] = np.maximum(
            candidate_ranks, is_miss * hash_table.dtype.type(len(frequent_pairs))
        )
    return ranks


def _select_non_overlapping(ranks: np.ndarray, n_frequent: int) -> np.ndarray:
    """Return the positions of non-overlapping frequent pairs.

    Where pairs overlap, the more frequent one takes priority. In a run of identical pairs, every other one is selected.
    """
    sentinel = ranks.dtype.type(2 * n_frequent)
    priorities = np.pad(2 * ranks, 1, constant_values=sentinel)
    priorities[2::2] += 1
    is_selected = np.zeros(len(priorities), dtype=bool)
    for _ in range(2):
        interior = priorities[1:-1]
        is_selected[1:-1] |= (
            (interior < sentinel)
            & (interior < priorities[:-2])
            & (interior < priorities[2:])
        )
        np.maximum(
            interior, (is_selected[:-2] | is_selected[2:]) * sentinel, out=interior
        )
    return np.flatnonzero(is_selected[1:-1])
