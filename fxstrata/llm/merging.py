"""Pair merging shared by the byte-level and character-level BPE tokenizers."""

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from typing import AnyStr

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fxstrata.llm.batches import lengths_to_offsets

# Pieces of up to this many bytes are merged in batches and cached.
MAX_SHORT_PIECE_LENGTH = 48

# `PieceCache` stops adding entries once it reaches this size.
REMEMBERED_PIECES = 100_000

# Marks a position whose symbol has been merged into the preceding one.
MERGED_SENTINEL = -1


def merge_pairs(piece: AnyStr, ranks: Mapping[AnyStr, float]) -> list[AnyStr]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

    Runs in O(n log n), so a piece can be as long as an entire text.
    """
    length, get_rank = len(piece), ranks.get
    # Linked list of symbols, indexed by start offset. `ends` holds each symbol's end offset, or 0
    # once it is merged into its predecessor. `prev_starts` holds the predecessor's start offset.
    ends = [*range(1, length + 1), 0]
    prev_starts = list(range(-1, length))
    heap = [
        (rank, start, start + 2)
        for start in range(length - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < length and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [piece[start:end] for start, end in enumerate(ends) if end]


class PairTable:
    """Vectorised `merge_pairs` for batches of short pieces.

    Symbol ids are assigned first to tokens in rank order, then to bytes or characters that occur
    only inside tokens. One extra id represents all out-of-vocabulary symbols.
    """

    def __init__(self, ranks: Mapping[AnyStr, float]):
        tokens = sorted(ranks, key=ranks.get)
        alphabet = sorted(
            {token[i : i + 1] for token in tokens for i in range(len(token))}
        )
        symbol_to_id = {
            symbol: i for i, symbol in enumerate(dict.fromkeys(tokens + alphabet))
        }
        self._unknown = len(symbol_to_id)
        self._of_unit = np.full(ord(alphabet[-1]) + 2, self._unknown)
        self._of_unit[list(map(ord, alphabet))] = [
            symbol_to_id[unit] for unit in alphabet
        ]

        merges = [
            (symbol_to_id[token[:i]], symbol_to_id[token[i:]], symbol_to_id[token])
            for token in tokens
            for i in range(1, len(token))
            if token[:i] in symbol_to_id and token[i:] in symbol_to_id
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(self._key(left, right))
        self._unions = np.append(merged, len(symbol_to_id))
        self._priority = np.full(self._unknown + 1, self._unknown)
        sorted_ranks = [ranks[token] for token in tokens]
        self._priority[: len(tokens)] = np.searchsorted(sorted_ranks, sorted_ranks)

    def merge(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the symbol starting at each position, or `MERGED_SENTINEL` if none does.

        `units` holds bytes or code points, split into non-empty pieces by `offsets`. Each pass
        merges one pair in every active piece, so the cost is quadratic in piece length.
        """
        symbols = self._of_unit.take(units, mode="clip")
        pair_tokens = self._union(symbols, np.roll(symbols, -1))
        pair_tokens[offsets[1:] - 1] = self._unknown
        positions = np.arange(len(symbols))
        lengths = np.diff(offsets)
        while len(positions):
            bounds = lengths_to_offsets(lengths)
            priority_keys = self._priority.take(
                pair_tokens.take(positions)
            ) << 32 | np.arange(len(positions))
            min_keys = np.minimum.reduceat(priority_keys, bounds[:-1])
            is_active = min_keys >> 32 < self._unknown
            merge_indices = min_keys[is_active] & 0xFFFFFFFF
            left = positions[merge_indices]
            right = positions[merge_indices + 1]
            symbols[left], symbols[right], pair_tokens[left] = (
                pair_tokens[left],
                MERGED_SENTINEL,
                self._unknown,
            )

            merges_with_prev = merge_indices[merge_indices > bounds[:-1][is_active]]
            merges_with_next = merge_indices[merge_indices + 2 < bounds[1:][is_active]]
            new_left = positions[
                np.concatenate([merges_with_prev - 1, merges_with_next])
            ]
            new_right = positions[
                np.concatenate([merges_with_prev, merges_with_next + 2])
            ]
            pair_tokens[new_left] = self._union(symbols[new_left], symbols[new_right])

            keep_mask = np.repeat(is_active, lengths)
            keep_mask[merge_indices + 1] = False
            positions = positions[keep_mask]
            lengths = lengths[is_active] - 1
        return symbols

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merged token id. Missing pairs get index -1, which maps to unknown."""
        return self._unions.take(self._pairs.get_indexer(self._key(left, right)))

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self._unknown + 1) + right


class PieceCache:
    """Per-worker result cache for short pieces. Never evicts, as frequent pieces appear early."""

    def __init__(self, result_type: pa.DataType):
        self._pieces = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def results(
        self,
        pieces: pa.Array,
        compute_short: Callable[[pa.Array], pa.Array],
        compute_long: Callable[[bytes], object],
    ) -> pa.Array:
        """Return each piece's result, batching short cache misses and computing long ones singly."""
        indices = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        is_long = pc.binary_length(pieces).to_numpy() > MAX_SHORT_PIECE_LENGTH
        is_cache_miss = (indices < 0) & ~is_long
        new_pieces = pieces.filter(is_cache_miss)
        short_results = pa.concat_arrays([self._results, compute_short(new_pieces)])
        long_results = pa.array(
            map(compute_long, pieces.filter(is_long).to_pylist()), self._results.type
        )
        indices[is_cache_miss] = len(self._results) + np.arange(len(new_pieces))
        indices[is_long] = len(short_results) + np.arange(len(long_results))
        if len(self._pieces) < REMEMBERED_PIECES:
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._results = short_results
        return pa.concat_arrays([short_results, long_results]).take(indices)
