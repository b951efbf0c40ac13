"""Bin packing from a histogram of item lengths. Runtime depends on the bin capacity, not on the item count.

A *configuration* is a multiset of lengths that fits in one bin. The linear program (LP) chooses how often to use each
configuration to meet the demand for every length with the fewest bins. It is solved by multiplicative weights:

- Each length has a dual price, which is scaled up while its demand is unmet and down while it is exceeded.
- Each known configuration's usage is multiplied by its value at those prices, which is 1 at the optimum.
- Column generation solves a knapsack problem to find the highest-value configuration containing each length.

The fractional solution is rounded to whole bins, limited by the available items. The LP is then re-solved for the
remaining demand, and the last few items are packed best-fit decreasing. A few bins are reopened and repacked with
them if that lowers the bin count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import compress

import numpy as np

Configuration = tuple[tuple[int, int], ...]
"""The ``(length, count)`` pairs in one bin, sorted by descending length."""

_MAX_SOLVES = 3
_PRICING_ROUNDS = 12
_STEPS_PER_PRICING = 25
_FINAL_WORK_BUDGET = 3_000_000
_PRICE_STEP = 0.02
_NEGLIGIBLE_SHARE = 1e-3
_BINS_TO_REOPEN = (0, 8, 32, 128, 512)


def plan_bins(histogram: Mapping[int, int], capacity: int) -> dict[Configuration, int]:
    """Return the number of bins to fill with each configuration, with exactly one slot for every item."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    bins: Counter[Configuration] = Counter()
    for _ in range(_MAX_SOLVES):
        if not remaining.any() or not (
            new_bins := _round_solution(solve_relaxation(remaining), remaining)
        ):
            break
        bins.update(new_bins)
    candidate_plans = (
        _pack_best_fit_decreasing(*_reopen_bins(bins, remaining, count))
        for count in _BINS_TO_REOPEN
    )
    return dict(sorted(min(candidate_plans, key=Counter.total).items(), reverse=True))


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional bin counts that approximately meet each ``demand[length]`` at capacity ``len(demand) - 1``."""
    capacity = len(demand) - 1
    rng = np.random.default_rng(0)
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    covered = np.zeros(capacity + 1)
    solution: dict[Configuration, float] = {}
    # Anneal from 5% of a bin's value down to the value of half a unit of length (at most 0.001).
    temperatures = np.geomspace(0.05, min(0.5 / capacity, 0.001), _PRICING_ROUNDS)
    for temperature in temperatures:
        target_demand = np.maximum(demand - covered, 0) + 0.02 * demand
        for configuration in find_best_configurations(
            prices, target_demand / target_demand.sum(), temperature, rng
        ):
            max_usage = min(
                target_demand[length] / count for length, count in configuration
            )
            solution[configuration] = max(
                solution.get(configuration, 0), 0.3 * max_usage
            )
        entries = [
            (column, *item)
            for column, configuration in enumerate(solution)
            for item in configuration
        ]
        columns, lengths, counts = np.array(entries).T.copy()
        usage = np.array(list(solution.values()))
        # Run extra steps after the final pricing round; cheaper steps allow more within the work budget.
        final_steps = np.clip(_FINAL_WORK_BUDGET // len(entries), 300, 3000)
        for _ in range(
            final_steps if temperature == temperatures[-1] else _STEPS_PER_PRICING
        ):
            covered = np.bincount(lengths, usage[columns] * counts, capacity + 1)
            demand_ratio = np.clip(demand / np.maximum(covered, 1e-12), 0.5, 2)
            usage *= np.bincount(columns, (prices * demand_ratio)[lengths] * counts)
            prices *= demand_ratio**_PRICE_STEP
        is_significant = (
            np.bincount(columns, usage[columns] * counts / demand[lengths])
            > _NEGLIGIBLE_SHARE
        )
        solution = dict(
            compress(zip(solution, usage.tolist(), strict=True), is_significant)
        )
    return solution


def find_best_configurations(
    prices: np.ndarray,
    demand_weights: np.ndarray,
    temperature: float,
    rng: np.random.Generator,
) -> list[Configuration]:
    """Find a highest-value configuration containing each length in demand, using a single knapsack table.

    Many configurations have nearly equal value, and a strict maximum would fill every bin with whichever length is
    slightly overpriced. Configurations within about ``temperature`` of each other are therefore treated as tied,
    and one is sampled according to ``demand_weights``. As the temperature nears zero, this is the exact knapsack.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(demand_weights)
    item_scores = np.full(capacity + 1, -np.inf)
    item_scores[lengths] = prices[lengths] / temperature + np.log(
        demand_weights[lengths]
    )
    # For each amount of free space, store its value and one chosen item length (0 if nothing fits).
    values = np.zeros(capacity + 1)
    choices = [0] * (capacity + 1)
    draws = 1 - rng.random(capacity + 1)
    # Break ties by penalizing unused space.
    values[: lengths[0]] = -np.minimum(3 * np.arange(lengths[0]), 9)
    for space in range(lengths[0], capacity + 1):
        logits = item_scores[1 : space + 1] + values[space - 1 :: -1]
        cum_weights = np.exp(logits - (max_logit := logits.max())).cumsum()
        values[space], choices[space] = (
            max_logit + np.log(cum_weights[-1]),
            int(cum_weights.searchsorted(draws[space] * cum_weights[-1])) + 1,
        )
    configurations = []
    for length in lengths.tolist():
        item_counts = {length: 1}
        space = capacity - length
        while next_length := choices[space]:
            item_counts[next_length] = item_counts.get(next_length, 0) + 1
            space -= next_length
        configurations.append(tuple(sorted(item_counts.items(), reverse=True)))
    return configurations


def filled(configuration: Configuration) -> int:
    return sum(length * count for length, count in configuration)


def _round_solution(
    solution: dict[Configuration, float], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round to whole bins, capped by the available items, and subtract the packed items from ``remaining`` in place."""
    bins: Counter[Configuration] = Counter()
    for configuration in sorted(solution, key=solution.get, reverse=True):
        bin_count = min(
            round(solution[configuration]),
            *(int(remaining[length]) // count for length, count in configuration),
        )
        if bin_count:
            bins[configuration] = bin_count
            for length, count in configuration:
                remaining[length] -= bin_count * count
    return bins


def _reopen_bins(
    bins: Counter[Configuration], remaining: np.ndarray, count: int
) -> tuple[Counter[Configuration], np.ndarray]:
    """Unpack one bin per configuration among the ``count`` least filled and the ``count`` with the shortest items."""
    bins, remaining = bins.copy(), remaining.copy()
    for configuration in {
        *sorted(bins, key=filled)[:count],
        *sorted(bins, key=lambda items: items[-1])[:count],
    }:
        bins[configuration] -= 1
        for length, item_count in configuration:
            remaining[length] += item_count
    return +bins, remaining


def _pack_best_fit_decreasing(
    bins: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Pack the remaining items, longest first, into the fullest bins they fit in, opening new bins as needed."""
    capacity = len(remaining) - 1
    bins[()] = int(remaining.sum())
    by_free_space = sorted(
        (capacity - filled(configuration), configuration) for configuration in bins
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        item_count = int(remaining[length])
        while item_count:
            space, old_config = by_free_space[
                index := bisect_left(by_free_space, (length,))
            ]
            items_per_bin = min(item_count, space // length)
            bin_count = min(bins[old_config], item_count // items_per_bin)
            new_config = tuple(
                sorted(
                    (
                        Counter(dict(old_config)) + Counter({length: items_per_bin})
                    ).items(),
                    reverse=True,
                )
            )
            bins[old_config] -= bin_count
            if not bins[old_config]:
                del by_free_space[index]
            if not bins[new_config]:
                insort(by_free_space, (space - items_per_bin * length, new_config))
            bins[new_config] += bin_count
            item_count -= bin_count * items_per_bin
    del bins[()]
    return +bins
