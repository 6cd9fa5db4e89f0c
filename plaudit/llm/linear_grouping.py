"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), applied to the chunks within one task."""

import itertools
from collections import defaultdict

import numpy as np

# Items up to this fraction of the bin capacity are treated as small.
SMALL_ITEM_FRACTION = 1 / 16
# Column generation stops within this relative optimality gap, or after this many pivots with negligible improvement.
TOLERANCE, PATIENCE = 1e-4, 200


def pack(lengths: np.ndarray, capacity: int, groups: int) -> np.ndarray:
    """Return the bin index assigned to each item.

    Large items are sorted into `groups` groups of equal cardinality and rounded up to their group's maximum length.
    The few distinct sizes are packed with the configuration LP, the actual items are assigned to the resulting slots,
    and the remaining items are placed by best fit.
    """
    order = np.argsort(-lengths, kind="stable")
    large_items = order[lengths[order] > capacity * SMALL_ITEM_FRACTION]
    bin_ids = np.full(len(lengths), -1)
    if len(large_items):
        sizes, demand = round_up_sizes(lengths[large_items], groups)
        configurations, usage = solve_configuration_lp(sizes, demand, capacity)
        layouts = [sizes.repeat(counts).tolist() for counts in configurations.T]
        planned_bins = [
            layout
            for layout, count in zip(layouts, usage, strict=True)
            for _ in range(int(count + 1e-9))
        ]
        bin_ids[large_items] = assign_to_planned_bins(
            lengths[large_items].tolist(), sorted(planned_bins, reverse=True), capacity
        )
    loads = np.bincount(bin_ids[bin_ids >= 0], lengths[bin_ids >= 0]).astype(int)
    unassigned = order[bin_ids[order] < 0]
    bin_ids[unassigned] = best_fit(
        lengths[unassigned].tolist(), (capacity - loads).tolist(), capacity
    )
    return bin_ids


def round_up_sizes(
    lengths_desc: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round descending lengths up to their group's maximum; return the distinct sizes (descending) and their counts."""
    group_size = max(1, -(-len(lengths_desc) // groups))
    sizes, demand = np.unique(
        lengths_desc[np.arange(len(lengths_desc)) // group_size * group_size],
        return_counts=True,
    )
    return sizes[::-1], demand[::-1]


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bin configurations, as columns of counts by size, and the usage of each that minimises the bin count.

    Uses column generation (Gilmore and Gomory, 1961): dual prices value each basic configuration at one bin, and a
    configuration with a higher value is pivoted into the basis. Usage may be fractional.
    """
    configurations = _greedy_configurations(sizes, demand, capacity)
    # Avoid `numpy.linalg.inv`, whose threads can deadlock in a forked process.
    inverse = np.eye(len(sizes))
    for column, counts in enumerate(configurations.T):
        _update_basis_inverse(inverse, inverse @ counts, column)
    usage = np.maximum(inverse @ demand, 0)
    lower_bound = sizes @ demand / capacity
    objectives = [usage.sum()]
    while (
        len(objectives) <= PATIENCE
        or objectives[-1] * (1 + TOLERANCE) < objectives[-PATIENCE]
    ):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (dual_prices @ entering))
        if usage.sum() <= lower_bound * (1 + TOLERANCE):
            break
        direction = inverse @ entering
        ratios = np.divide(
            usage, direction, out=np.full(len(usage), np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        usage = np.maximum(usage - ratios[leaving] * direction, 0)
        configurations[:, leaving], usage[leaving] = entering, ratios[leaving]
        _update_basis_inverse(inverse, direction, leaving)
        objectives.append(usage.sum())
    return configurations, usage


def _update_basis_inverse(
    inverse: np.ndarray, direction: np.ndarray, leaving: int
) -> None:
    """Update `inverse` in place when column `leaving` is replaced; `direction` is `inverse` times the new column."""
    pivot_row = inverse[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(direction)
    inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    inverse[leaving] = pivot_row


def _greedy_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis by filling bins largest size first, repeating each configuration until a size runs out.

    Each configuration is stored in the column of the exhausted size, so the matrix can be inverted by diagonal pivots.
    """
    configurations = np.zeros((len(sizes), len(sizes)), int)
    remaining = demand.astype(float)
    active = np.ones(len(sizes), bool)
    while active.any():
        counts = np.zeros(len(sizes), int)
        free_space = capacity
        while (candidates := np.flatnonzero(active & (sizes <= free_space))).size:
            counts[candidates[0]], free_space = divmod(free_space, sizes[candidates[0]])
        repeats = np.divide(
            remaining, counts, out=np.full(len(remaining), np.inf), where=counts > 0
        )
        exhausted = repeats.argmin()
        remaining, active[exhausted], configurations[:, exhausted] = (
            remaining - repeats[exhausted] * counts,
            False,
            counts,
        )
    return configurations


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack in ascending size order, skipping sizes dominated by smaller ones."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, size, price in zip(
        range(len(sizes))[::-1],
        sizes[::-1].tolist(),
        prices[::-1].tolist(),
        strict=True,
    ):
        if price <= best_value[size] + 1e-12:
            continue
        for start in range(size, capacity + 1, size):
            end = min(start + size, capacity + 1)
            candidate_value = best_value[start - size : end - size] + price
            last_item[start:end][candidate_value > best_value[start:end]] = item
            np.maximum(
                best_value[start:end], candidate_value, out=best_value[start:end]
            )
    counts = np.zeros(len(sizes), int)
    free_space = capacity
    while last_item[free_space] >= 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return counts


def assign_to_planned_bins(
    lengths: list[int], planned_bins: list[list[int]], capacity: int
) -> list[int]:
    """Return each item's bin index, or -1 if unassigned. `planned_bins` lists the rounded slot sizes of each bin.

    Each slot takes the longest unassigned item that fits. A bin's last slot also gets all the space left unused by the
    others and takes as many items as fit, which recovers the capacity lost to rounding up.
    """
    pending_by_length = defaultdict(list)
    for index, length in reversed(list(enumerate(lengths))):
        pending_by_length[length].append(index)
    # Bit n is set while an item of length n is unassigned.
    pending_mask = sum(1 << length for length in pending_by_length)
    bin_ids = [-1] * len(lengths)
    for index, sizes in enumerate(planned_bins):
        free_space = capacity
        for size in itertools.chain(sizes[:-1], itertools.repeat(capacity)):
            if candidate_mask := pending_mask & ((2 << min(size, free_space)) - 1):
                length = candidate_mask.bit_length() - 1
                bin_ids[pending_by_length[length].pop()], free_space = (
                    index,
                    free_space - length,
                )
                if not pending_by_length[length]:
                    pending_mask ^= 1 << length
            elif size >= free_space:
                break
    return bin_ids


def best_fit(
    lengths: list[int], initial_free_space: list[int], capacity: int
) -> list[int]:
    """Assign each item to the tightest bin that fits it, starting from open bins with `initial_free_space`."""
    bins_by_space = defaultdict(list)
    for bin_id, free_space in enumerate(initial_free_space):
        bins_by_space[free_space].append(bin_id)
    # Bit n is set while some bin's free space is exactly n.
    space_mask = sum(1 << free_space for free_space in bins_by_space)
    num_bins = len(initial_free_space)
    bin_ids = []
    for length in lengths:
        if candidate_mask := space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, bin_id, num_bins = capacity, num_bins, num_bins + 1
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << free_space - length
        bin_ids.append(bin_id)
    return bin_ids
