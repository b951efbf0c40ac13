"""Hamming-distance self-join of 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into partitions. Two fingerprints that differ in at most d bits differ in at most t[i] bits in
some partition i, for any thresholds whose ``t[i] + 1`` sum to ``d + 1``; a threshold of -1 skips a partition.
Thresholds can therefore be chosen per fingerprint to minimise its expected number of candidates. Correlated bits
are grouped into the same partition, which confines a fingerprint's hot buckets to a few partitions it can skip.
Cardinality estimates affect performance only; the resulting edges are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.components import EDGE_SCHEMA, Edges, contract_edges
from tallyhouse.llm.runtime import (
    map_batches,
    lengths_to_offsets,
    ranges,
    find_run_offsets,
)
from tallyhouse.llm.tiles import partition_into_tiles, rebatch_by_tile
from tallyhouse.scratch import StagedData

Partitions = list[list[int]]

BITS = 64

_HISTOGRAM_BITS = 16
_MAX_PAIRS_IN_MEMORY = 1 << 19


def find_hamming_edges(
    fingerprints: StagedData,
    max_distance: int,
    slice_rows: int = 1024,
    probe_cost: float = 100,
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as all pairs within ``max_distance`` bits.

    The ``node`` column of ``fingerprints`` must be unique. The driver collects only fixed-size aggregates: a
    64 x 64 bit co-occurrence matrix and histograms of 16-bit values. ``probe_cost`` is the cost of shuffling one
    probe relative to verifying one candidate.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must lie between 0 and {BITS - 1}")
    nodes_df = fingerprints.rows.select("node")
    row_count = fingerprints.row_count
    cooccurrence = _aggregate_counts(nodes_df, _count_bit_pairs, (BITS, BITS))
    partitions = group_correlated_bits(
        cooccurrence, row_count, partition_count(row_count, max_distance, probe_cost)
    )
    num_histograms = sum(len(_split_bit_partition(bits)) for bits in partitions)
    histograms = _aggregate_counts(
        nodes_df,
        partial(_build_histograms, partitions),
        (num_histograms, 1 << _HISTOGRAM_BITS),
    )
    planner = ProbePlanner(partitions, histograms, max_distance, probe_cost)
    entries_df = map_batches(
        nodes_df,
        planner.entries,
        "bucket long, node long, indexed boolean, probes boolean",
    )
    tiles_df = partition_into_tiles(entries_df, row_count * len(partitions), slice_rows)
    return map_batches(
        tiles_df,
        lambda batches: contract_edges(_verify_candidates(max_distance, batches)),
        EDGE_SCHEMA,
    )


def partition_count(num_fingerprints: int, max_distance: int, probe_cost: float) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. Larger corpora get fewer, wider partitions."""

    def estimate_cost(partitions: int) -> float:
        allocations = zip(
            _split_evenly(BITS, partitions),
            _split_evenly(max_distance + 1, partitions),
            strict=True,
        )
        return sum(
            _hamming_ball_size(width, budget - 1)
            * (probe_cost + num_fingerprints / 2**width)
            for width, budget in allocations
        )

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, partitions: int
) -> Partitions:
    """Build evenly sized partitions by greedily adding the bit most correlated with each partition's current bits.

    ``cooccurrence[i, j]`` is the number of fingerprints, out of ``count``, in which both bits are set.
    """
    joint_probs = cooccurrence / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    affinity = (covariance / np.outer(stddev, stddev)) ** 2 * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for width in _split_evenly(BITS, partitions):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(
                        affinity[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds ``[partition, query]``, given ``costs[partition, threshold + 1, query]``.

    Dynamic programming allocates a budget of ``costs.shape[1] - 1`` across partitions, vectorised over all queries.
    """
    num_partitions, num_levels, num_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    budgets = np.zeros((num_partitions, num_queries), np.int64)
    budgets[0] = num_levels - 1
    for partition in range(num_partitions - 1, 0, -1):
        budgets[partition] = backpointers[partition - 1][
            budgets[0], np.arange(num_queries)
        ]
        budgets[0] -= budgets[partition]
    return budgets - 1


@dataclass(frozen=True)
class ProbePlanner:
    """Indexes each fingerprint into one bucket per bit partition and generates its probes."""

    partitions: Partitions
    histograms: np.ndarray
    max_distance: int
    probe_cost: float

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        neighbours = _count_neighbours(self.histograms, self.max_distance)
        for batch in batches:
            nodes = batch["node"].to_numpy()
            thresholds = allocate_thresholds(self._costs(nodes, neighbours))
            for partition_index, (bits, threshold) in enumerate(
                zip(self.partitions, thresholds, strict=True)
            ):
                buckets = partition_index << BITS // 2 | _extract_bits(nodes, bits)
                yield buckets, nodes, np.ones(len(nodes), bool), threshold >= 0
                for distance in range(1, threshold.max() + 1):
                    flip_masks = _build_flip_masks(len(bits), distance)
                    probe_indices = np.flatnonzero(threshold >= distance)
                    for chunk in np.array_split(
                        probe_indices,
                        1
                        + len(probe_indices) * len(flip_masks) // _MAX_PAIRS_IN_MEMORY,
                    ):
                        is_probe = np.ones(len(chunk) * len(flip_masks), bool)
                        yield (buckets[chunk, None] ^ flip_masks).ravel(), nodes[
                            chunk
                        ].repeat(len(flip_masks)), ~is_probe, is_probe

    def _costs(self, nodes: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe cost by partition, threshold and node, assuming independent partition halves."""
        num_levels = self.max_distance + 1
        total = self.histograms[0].sum()
        neighbour_tables = iter(neighbours)
        costs = np.zeros((len(self.partitions), num_levels + 1, len(nodes)))
        for cost, bits in zip(costs, self.partitions, strict=True):
            counts, *other_halves = (
                next(neighbour_tables)[:, _extract_bits(nodes, half)]
                for half in _split_bit_partition(bits)
            )
            for other_counts in other_halves:
                counts = np.stack(
                    [
                        (counts[: dist + 1] * other_counts[dist::-1]).sum(axis=0)
                        / total
                        for dist in range(num_levels)
                    ]
                )
            probe_counts = np.array(
                [
                    _hamming_ball_size(len(bits), threshold)
                    for threshold in range(num_levels)
                ],
                float,
            )
            cost[1:] = counts.cumsum(axis=0) + self.probe_cost * probe_counts[:, None]
        return costs


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Edges]:
    """Compare each probe with the indexed fingerprints in its tile, chunking the pairs to bound memory use."""
    for batch, offsets in rebatch_by_tile(batches):
        nodes, slices, low_slices, high_slices = (
            batch[name].to_numpy()
            for name in ("node", "slice", "low_slice", "high_slice")
        )
        is_indexed, is_probe = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("indexed", "probes")
        )
        side_keys = 2 * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + (
            slices != low_slices
        )
        probe_keys = (side_keys ^ (low_slices != high_slices))[is_probe]
        match_starts = np.searchsorted(side_keys[is_indexed], probe_keys)
        match_counts = (
            np.searchsorted(side_keys[is_indexed], probe_keys, "right") - match_starts
        )
        probe_nodes = nodes[is_probe]
        indexed_nodes = nodes[is_indexed]
        for start, end in pairwise(
            find_run_offsets(
                lengths_to_offsets(match_counts)[:-1] // _MAX_PAIRS_IN_MEMORY
            )
        ):
            left = probe_nodes[start:end].repeat(match_counts[start:end])
            right = indexed_nodes[
                ranges(match_starts[start:end], match_counts[start:end])
            ]
            # Every matching pair is found from both sides, so keep only one direction.
            is_match = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield left[is_match], right[is_match]


def _aggregate_counts(
    nodes: DataFrame, count: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum a count matrix over all fingerprints, pre-aggregating within each task before the shuffle."""

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        total = sum(
            (count(batch["node"].to_numpy()) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield np.flatnonzero(total), total[total > 0]

    cells, sums = (
        map_batches(nodes, compute_partial_counts, "cell int, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    matrix = np.zeros(shape, np.int64)
    matrix.flat[cells.to_numpy()] = sums.to_numpy()
    return matrix


def _count_bit_pairs(nodes: np.ndarray) -> np.ndarray:
    bits = (nodes[:, None] >> np.arange(BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _build_histograms(partitions: Partitions, nodes: np.ndarray) -> np.ndarray:
    values = (
        _extract_bits(nodes, half)
        for bits in partitions
        for half in _split_bit_partition(bits)
    )
    return np.stack(
        [np.bincount(value, minlength=1 << _HISTOGRAM_BITS) for value in values]
    )


def _count_neighbours(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    """Count fingerprints at each exact Hamming distance from each value, indexed as ``[histogram, distance, value]``."""
    counts = np.zeros(
        (len(histograms), max_distance + 1, 1 << _HISTOGRAM_BITS), np.float32
    )
    counts[:, 0] = histograms
    for bit in range(_HISTOGRAM_BITS):
        counts_by_bit = counts.reshape(*counts.shape[:2], -1, 2, 1 << bit)
        counts_by_bit[:, 1:] += counts_by_bit[:, :-1, :, ::-1].copy()
    return counts


def _extract_bits(nodes: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((nodes >> bit & 1) << position for position, bit in enumerate(bits))


def _split_bit_partition(bits: list[int]) -> list[list[int]]:
    """Split a partition into one or two groups of bits, each narrow enough for a histogram."""
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _split_evenly(total: int, parts: int) -> list[int]:
    return [total // parts + (part < total % parts) for part in range(parts)]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


@cache
def _build_flip_masks(width: int, distance: int) -> np.ndarray:
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(width), distance)
        ],
        np.int64,
    )
