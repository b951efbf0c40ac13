"""Rank-based BPE encoding: repeatedly merge the lowest-ranked adjacent pair, leftmost first, until none remains."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from tallyhouse.llm.runtime import lengths_to_offsets

_MAX_VECTORIZED_LENGTH = 32
_NO_RANK = 1 << 30


class RankMerger:
    """BPE encoder that vectorizes short pre-tokens and uses a heap for long ones, which would need too many passes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._unions = np.array(
            [*sorted(pair_ranks), (_NO_RANK << 32, _NO_RANK)]
        ).T.copy()

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        pieces = list(map(str.encode, pre_tokens))
        short_ids = iter(
            self._in_lockstep(
                [piece for piece in pieces if len(piece) <= _MAX_VECTORIZED_LENGTH]
            )
        )
        merged = (
            (
                next(short_ids)
                if len(piece) <= _MAX_VECTORIZED_LENGTH
                else self._by_heap(piece)
            )
            for piece in pieces
        )
        exact_match_ranks = map(self._ranks.get, pieces)
        return [
            ids if rank is None else [rank]
            for ids, rank in zip(merged, exact_match_ranks, strict=True)
        ]

    def _in_lockstep(self, pieces: list[bytes]) -> list[list[int]]:
        if not pieces:
            return []
        # Append an unmergeable sentinel to each piece. The last one also precedes the first piece by wraparound.
        byte_offsets = lengths_to_offsets(list(map(len, pieces)))
        tokens = np.insert(
            self._byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)],
            byte_offsets[1:],
            _NO_RANK - 1,
        )
        offsets, pair_ranks = byte_offsets + np.arange(
            len(byte_offsets)
        ), self._union_of(tokens, np.roll(tokens, -1))
        while True:
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(tokens)), offsets[:-1]
            )
            can_merge = best_pairs < _NO_RANK << 32
            if not can_merge.any():
                ids = tokens.tolist()
                return [
                    ids[start : end - 1] for start, end in pairwise(offsets.tolist())
                ]
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            tokens[positions] = pair_ranks[positions]
            tokens = np.delete(tokens, positions + 1)
            pair_ranks = np.delete(pair_ranks, positions + 1)
            offsets, positions = offsets - lengths_to_offsets(
                can_merge
            ), positions - np.arange(len(positions))
            for left in (positions - 1, positions):
                pair_ranks[left] = self._union_of(tokens[left], tokens[left + 1])

    def _union_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._pairs, pairs := left << 32 | right)
        return np.where(self._pairs[indices] == pairs, self._unions[indices], _NO_RANK)

    def _by_heap(self, piece: bytes) -> list[int]:
        get_rank, size = self._ranks.get, len(piece)
        # ends[i] is the end of the token starting at byte i, or 0 once it is merged away. starts is the inverse map.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(piece[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(ends[:size])
            if end
        ]
