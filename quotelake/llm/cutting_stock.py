"""Solve the cutting-stock problem for a histogram of sizes using column generation.

A pattern specifies how many pieces of each size go into one bin. The linear program (LP) chooses
how often to use each pattern so that all pieces are packed into the fewest bins. There are too many
patterns to enumerate, so the simplex method starts from a small basis, and a knapsack subproblem
over the dual prices generates improving patterns. The cost depends on the number of distinct sizes,
not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

_EPSILON = 1e-9


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly `demand[i]` pieces of size `sizes[i]`.

    Sizes must be sorted ascending and must not exceed `capacity`. The LP solution is rounded down,
    and the remaining pieces (less than one bin's worth per size) are packed greedily, largest first.
    """
    plan, remaining = [], demand.copy()

    def apply_pattern(pattern: np.ndarray, max_bins: float) -> None:
        present = pattern > 0
        if (
            num_bins := int(
                min(max_bins, (remaining[present] // pattern[present]).min())
            )
        ) > 0:
            plan.append((pattern, num_bins))
            remaining[:] -= num_bins * pattern

    if demand.any():
        patterns, amounts = solve_lp_relaxation(sizes, demand, capacity)
        for pattern, amount in zip(patterns, amounts, strict=True):
            apply_pattern(pattern, amount + 0.01)
    while remaining.any():
        apply_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def plan_extra_splits(
    histogram: Mapping[int, int], capacity: int, max_waste: float
) -> dict[int, list[int]]:
    """Map each size to the parts to split it into so that the LP's waste fraction is at most `max_waste`.

    Most sizes are left unsplit. However, many pieces of, say, 0.6 bins may have too few smaller
    pieces to be packed with. The sizes responsible for most of the waste are then split into a part
    whose copies fill a bin and a remainder.
    """
    splits = {size: [size] for size in histogram}
    while splits:
        sizes, demand = compute_demand(histogram, splits)
        patterns, amounts = solve_lp_relaxation(
            sizes, demand, capacity, tolerance=max_waste / 4
        )
        waste_by_size = Counter()
        pattern_waste = amounts * (1 - patterns @ sizes / capacity)
        for pattern, waste in zip(patterns, pattern_waste, strict=True):
            waste_by_size.update(
                dict.fromkeys(
                    sizes[(pattern > 0) & (capacity % sizes > 0)][-1:].tolist(), waste
                )
            )
        if not waste_by_size or pattern_waste.sum() <= max_waste * amounts.sum():
            break
        worst_sizes, sorted_waste = zip(*waste_by_size.most_common(), strict=True)
        worst_sizes = worst_sizes[
            : np.searchsorted(np.cumsum(sorted_waste), 0.75 * sum(sorted_waste)) + 1
        ]
        head_sizes = {size: capacity // (capacity // size + 1) for size in worst_sizes}
        cuts = {
            size: [head_size, size - head_size]
            for size, head_size in head_sizes.items()
        }
        splits = {
            size: [piece for part in parts for piece in cuts.get(part, [part])]
            for size, parts in splits.items()
        }
    return splits


def compute_demand(
    histogram: Mapping[int, int], splits: Mapping[int, list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes in ascending order and the count of each after applying `splits`."""
    demand = Counter()
    for size, count in histogram.items():
        for part in splits[size]:
            demand[part] += count
    return tuple(np.array(sorted(demand.items()), np.int64).reshape(-1, 2).T)


def solve_lp_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = 1e-4,
    max_pricings: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns, one per row, and their fractional bin counts.

    Stops once the total bin count is provably within the relative `tolerance` of the optimum, or
    after `max_pricings` pricing rounds. The solution covers the full demand at every iteration.
    """
    # Perturb the demand slightly to prevent the simplex method from cycling on degenerate pivots.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
    basis = _build_initial_basis(sizes, perturbed_demand, capacity)
    lower_bound = (sizes * perturbed_demand).sum() / capacity
    for _ in range(max_pricings):
        candidates = np.array(
            list(_generate_patterns(sizes, basis.prices, capacity)), float
        )
        lower_bound = max(
            lower_bound, basis.amounts.sum() / basis.worths(candidates).max()
        )
        if basis.amounts.sum() <= lower_bound * (1 + tolerance):
            break
        for _ in sizes:
            total_prices = basis.worths(candidates)
            if total_prices.max() <= 1 + _EPSILON:
                break
            basis.admit(candidates[total_prices.argmax()])
    return basis.patterns, basis.amounts


class _Basis:
    """Simplex basis with as many patterns as sizes, `amounts` that meet the demand, and dual `prices` per size.

    Starts with one bin per piece. The inverse of the pattern matrix is updated on every pivot.
    """

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self._inverse = np.eye(len(demand))
        self.amounts = demand.copy()
        self.prices = np.ones(len(demand))

    def worths(self, patterns: np.ndarray) -> np.ndarray:
        return np.einsum("...i,i", patterns, self.prices)

    def admit(self, pattern: np.ndarray) -> int:
        """Pivot `pattern` into the basis at its maximum feasible amount and return the index it replaces."""
        present = np.flatnonzero(pattern)
        direction = (self._inverse[:, present] * pattern[present]).sum(axis=1)
        decreasing = np.flatnonzero(direction > 1e-7)
        changed = np.flatnonzero(np.abs(direction) > _EPSILON)
        pivot = decreasing[np.argmin(self.amounts[decreasing] / direction[decreasing])]
        amount = self.amounts[pivot] / direction[pivot]
        pivot_row = self._inverse[pivot] / direction[pivot]
        self.prices -= (self.worths(pattern) - 1) * pivot_row
        self.amounts = np.maximum(self.amounts - amount * direction, 0)
        self._inverse[changed] -= np.outer(direction[changed], pivot_row)
        self.patterns[pivot], self.amounts[pivot], self._inverse[pivot] = (
            pattern,
            amount,
            pivot_row,
        )
        return pivot


def _generate_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Solve an unbounded knapsack and yield, for each size, the highest-priced pattern that includes it."""
    best_price = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for free_space in range(sizes[0], capacity + 1):
        num_fitting = np.searchsorted(sizes, free_space, side="right")
        totals = prices[:num_fitting] + best_price[free_space - sizes[:num_fitting]]
        if totals.max() > _EPSILON:
            last_piece[free_space], best_price[free_space] = (
                num_fitting - 1 - totals[::-1].argmax(),
                totals.max(),
            )
    for first_piece in range(len(sizes)):
        pattern = np.zeros(len(sizes), np.int64)
        piece = first_piece
        free_space = capacity
        while piece >= 0:
            pattern[piece] += 1
            free_space -= sizes[piece]
            piece = last_piece[free_space]
        yield pattern


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> _Basis:
    """Build the initial basis from greedy patterns, each of which exhausts one more size."""
    basis = _Basis(demand)
    supply = np.full(len(sizes), capacity)
    for _ in sizes:
        supply[basis.admit(_build_greedy_pattern(sizes, supply, capacity))] = 0
    return basis


def _build_greedy_pattern(
    sizes: np.ndarray, supply: np.ndarray, capacity: int
) -> np.ndarray:
    """Fill one bin from `supply`, always choosing the largest piece that fits."""
    pattern = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while len(candidates := np.flatnonzero((sizes <= free_space) & (pattern < supply))):
        piece = candidates[-1]
        pattern[piece] = min(supply[piece], free_space // sizes[piece])
        free_space -= pattern[piece] * sizes[piece]
    return pattern
