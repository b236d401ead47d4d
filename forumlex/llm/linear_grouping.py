"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981).

The input is a histogram of lengths and the plan is run-length encoded, so neither grows with the
number of items.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import numpy as np

GROUPS = 512
SMALL_SHARE = 1 / 4
# Stop the configuration search once the bin count is within this gap of a proven lower bound.
_RELATIVE_GAP = 5e-4
_MAX_PRICING_ROUNDS = 30
_TOLERANCE = 1e-7

# The ordered item lengths in a bin, and the number of identical bins.
Run = tuple[tuple[int, ...], int]


def plan_bins(
    histogram: dict[int, int],
    capacity: int,
    groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[Run]:
    """Pack each item into one bin; ``histogram`` maps lengths from 1 to ``capacity`` to counts.

    Lengths above ``small_share`` of the capacity are rounded up within ``groups`` groups of equal
    cardinality, and a linear program chooses configurations of the rounded sizes. The integer part
    of its solution is filled with the actual lengths. Leftover and small items are packed using
    best-fit decreasing.
    """
    remaining = dict(histogram)
    num_full_bins = remaining.pop(capacity, 0)
    large_items = {
        n: remaining.pop(n)
        for n in sorted(remaining, reverse=True)
        if n > small_share * capacity
    }
    size_groups = _group_lengths(large_items, groups)
    sizes = np.array(list(size_groups), np.int64)
    demand = np.array(
        [sum(count for _, count in group) for group in size_groups.values()], float
    )
    runs = [((capacity,), num_full_bins)] if num_full_bins else []
    for configuration, count in _solve_configurations(sizes, demand, capacity):
        runs += _fill_slots(
            [size_groups[size] for size in np.repeat(sizes, configuration)], count
        )
    for length, count in (entry for group in size_groups.values() for entry in group):
        remaining[length] = remaining.get(length, 0) + count
    return _pack_best_fit(runs, remaining, capacity)


def _group_lengths(histogram_desc: dict[int, int], groups: int) -> dict[int, deque]:
    """Map each group's largest length to the (length, count) pairs that are rounded up to it."""
    cardinality = -(-sum(histogram_desc.values()) // groups)
    size_groups, free_slots, size = {}, 0, 0
    for length, count in histogram_desc.items():
        while count:
            if not free_slots:
                free_slots, size = cardinality, length
            assigned = min(free_slots, count)
            size_groups.setdefault(size, deque()).append((length, assigned))
            free_slots = free_slots - assigned
            count = count - assigned
    return size_groups


def _solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (item counts per size) and the integer number of bins for each.

    Start from a greedy minimum-slack solution. Unless it is provably near optimal, improve it with
    the revised simplex method and knapsack column generation (Gilmore and Gomory, 1961).
    """
    initial_solution = list(_min_slack_configurations(sizes, demand, capacity))
    initial_bins = sum(count for _, count in initial_solution)
    lower_bound = sizes @ demand / capacity
    if _is_near_optimal(initial_bins, lower_bound):
        return initial_solution
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly upward so that ties do not stall the simplex method.
    bin_counts = basis_inv @ (
        demand * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    candidates = np.array(
        [configuration for configuration, _ in initial_solution], float
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        candidate_values = candidates @ basis_inv.sum(axis=0)
        while candidate_values.max() > 1 + _TOLERANCE:
            entering = candidates[candidate_values.argmax()]
            direction = basis_inv[:, entering > 0] @ entering[entering > 0]
            rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = rows[(bin_counts[rows] / direction[rows]).argmin()]
            step = bin_counts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            basis[leaving], basis_inv[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                step,
            )
            candidate_values -= (candidate_values.max() - 1) * (candidates @ pivot_row)
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_pricing_problem(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, bin_counts.sum() / (candidates @ dual_prices).max()
        )
        if _is_near_optimal(bin_counts.sum(), lower_bound):
            break
    if _is_near_optimal(initial_bins, bin_counts.sum()):
        return initial_solution
    return [
        (basis[row], int(bin_counts[row])) for row in np.flatnonzero(bin_counts >= 1)
    ]


def _is_near_optimal(num_bins: float, lower_bound: float) -> bool:
    return num_bins - lower_bound <= max(2, _RELATIVE_GAP * lower_bound)


def _min_slack_configurations(
    sizes_desc: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Combine the largest remaining size with a minimum-slack subset until all demand is met."""
    remaining = demand.astype(np.int64)
    sizes = sizes_desc.tolist()
    while remaining.any():
        configuration = np.zeros(len(sizes), np.int64)
        configuration[np.flatnonzero(remaining)[0]] = 1
        free_space = capacity - int(configuration @ sizes_desc)
        items = np.repeat(
            np.arange(len(sizes)),
            np.minimum(remaining - configuration, free_space // sizes_desc),
        )
        # Bit n of subset_sums[k] is set if a subset of the first k items sums to n.
        subset_sums = [1]
        for item in items:
            subset_sums.append(
                (subset_sums[-1] | subset_sums[-1] << sizes[item])
                & ((2 << free_space) - 1)
            )
            if subset_sums[-1] >> free_space:
                break
        total = subset_sums[-1].bit_length() - 1
        for item, sums_without_item in reversed(list(zip(items, subset_sums[:-1]))):
            if not sums_without_item >> total & 1:
                configuration[item] += 1
                total -= sizes[item]
        count = int(
            (remaining[configuration > 0] // configuration[configuration > 0]).min()
        )
        remaining -= count * configuration
        yield configuration, count


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return a configuration that contains it and maximizes the total dual price."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(dual_prices > 0):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            current = best_values[start : start + size]
            with_item = (
                best_values[start - size : start][: len(current)] + dual_prices[item]
            )
            last_item[start : start + size][with_item > current] = item
            np.maximum(current, with_item, out=current)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[rows]]
        configurations[rows, items] += 1
        free_space[rows] -= sizes[items]
    return configurations


def _fill_slots(slot_groups: list[deque], num_bins: int) -> list[Run]:
    """Fill each slot of ``num_bins`` identical bins, consuming actual lengths from its group."""
    runs = [((), num_bins)]
    for group in slot_groups:
        next_runs = []
        for lengths, needed in runs:
            while needed and group:
                length, available = group.popleft()
                assigned = min(needed, available)
                if available > assigned:
                    group.appendleft((length, available - assigned))
                next_runs.append(((*lengths, length), assigned))
                needed -= assigned
            if needed:
                next_runs.append((lengths, needed))
        runs = next_runs
    return [run for run in runs if run[0]]


def _pack_best_fit(
    runs: list[Run], histogram: dict[int, int], capacity: int
) -> list[Run]:
    """Add items by best-fit decreasing: longest first, each into the fullest bin it fits in."""
    sorted_runs = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in runs
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(sorted_runs, (length,))
            fits = index < len(sorted_runs)
            free_space, lengths, count = (
                sorted_runs.pop(index) if fits else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // per_bin)
            insort(
                sorted_runs,
                (
                    free_space - per_bin * length,
                    lengths + (length,) * per_bin,
                    bins_used,
                ),
            )
            if fits and bins_used < count:
                insort(sorted_runs, (free_space, lengths, count - bins_used))
            remaining -= bins_used * per_bin
    return [(lengths, count) for _, lengths, count in sorted_runs]
