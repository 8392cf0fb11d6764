"""Plan how to bin-pack items into sequences using only a histogram of their lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved
Within 1 + epsilon in Linear Time" (1981). Sequences that hold the same lengths are handled
together as a run, so time and memory depend on the capacity and not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_LARGE_ITEM_DIVISOR = 4
"""An item is large if its length exceeds the sequence capacity divided by this value."""
_MAX_PRICING_ROUNDS = 100
_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """An assignment of ``count`` items of one ``length``, starting at ``first_rank``, to consecutive sequences.

    Beginning with ``first_sequence``, every sequence receives ``each`` items, starting at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int = 256
) -> list[Placement]:
    """Assign all items to sequences numbered from 0, given the item count for each length.

    Large items are sorted and split into ``groups`` of equal cardinality, each rounded up to its
    maximum length. This leaves few enough sizes to solve the configuration LP. Actual items then
    replace the rounded ones, and the remaining items are packed with best-fit decreasing.
    """
    packer = _Packer(histogram, capacity)
    large_items = {
        length: count
        for length, count in histogram.items()
        if capacity / _LARGE_ITEM_DIVISOR < length < capacity
    }
    size_groups = _build_linear_groups(large_items, groups)
    for configuration, num_sequences in _get_integer_configurations(
        size_groups, capacity
    ):
        runs = [packer.open(num_sequences)]
        for size in configuration:
            runs = [
                subrun
                for run in runs
                for subrun in packer.substitute(run, size_groups[size])
            ]
        packer.release(*runs)
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


def _build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Map each rounded size to its item counts by actual length, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    size_groups: dict[int, Counter] = defaultdict(Counter)
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            size_groups[size][length] += num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return size_groups


def _get_integer_configurations(
    size_groups: Mapping[int, Counter], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each configuration's sizes and integer sequence count. Rounding may leave a few items unassigned."""
    if not size_groups:
        return
    sizes = np.array(list(size_groups))
    demand = np.array([group.total() for group in size_groups.values()])
    basis, solution = _solve_configuration_lp(sizes, demand, capacity)
    for column in np.argsort(-solution, kind="stable"):
        item_counts = basis[:, column]
        num_sequences = min(
            round(solution[column]),
            int((demand[item_counts > 0] // item_counts[item_counts > 0]).min()),
        )
        if num_sequences > 0:
            demand -= num_sequences * item_counts
            yield np.repeat(sizes, item_counts).tolist(), num_sequences


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation of meeting the demand with the fewest sequences.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    Returns the configurations and their fractional sequence counts.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ demand
    for _ in range(_MAX_PRICING_ROUNDS):
        improved = False
        for items in _solve_pricing_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        ):
            direction = basis_inverse[:, items].sum(axis=1)
            if direction.sum() <= 1 + _TOLERANCE:
                continue
            pivot_candidates = np.flatnonzero(direction > _TOLERANCE)
            leaving = pivot_candidates[
                np.argmin(solution[pivot_candidates] / direction[pivot_candidates])
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step_size = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution[nonzero_rows] -= direction[nonzero_rows] * step_size
            basis_inverse[leaving], solution[leaving] = pivot_row, step_size
            basis[:, leaving] = np.bincount(items, minlength=len(sizes))
            improved = True
        if not improved:
            break
    return basis, solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """For each positively priced size, yield the highest-value configuration containing it, as size indices."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    positive_indices = np.flatnonzero(prices > _TOLERANCE).tolist()
    for index in positive_indices:
        size = sizes[index]
        for _ in range(capacity // size):
            candidate_values = best_values[:-size] + prices[index]
            improved = candidate_values > best_values[size:] + _TOLERANCE
            best_values[size:][improved], last_added[size:][improved] = (
                candidate_values[improved],
                index,
            )
    for index in positive_indices:
        items, remaining_capacity = [], capacity
        while index >= 0:
            items.append(index)
            remaining_capacity -= sizes[index]
            index = last_added[remaining_capacity]
        yield items


class _Packer:
    """Tracks placements and the runs that still have free space, in ascending order of remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter = Counter()
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def open(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def release(self, *runs: _SequenceRun) -> None:
        """Make runs with remaining capacity available to :meth:`best_fit`."""
        for run in runs:
            if run.room and run.count:
                insort(self._runs, run)

    def substitute(self, run: _SequenceRun, group: Counter) -> Iterator[_SequenceRun]:
        """Assign one item from the group to each sequence in the run, splitting the run by item length."""
        while run.count:
            length = next(iter(group))
            updated_run, run = self._place(
                run, length, min(run.count, group[length]), 1
            )
            group[length] -= updated_run.count
            if not group[length]:
                del group[length]
            yield updated_run

    def best_fit(self, length: int) -> None:
        """Pack the remaining items of one length. A sequence stays the best fit until no more of them fit in it."""
        while remaining := self._histogram[length] - self._placed[length]:
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                run = self._runs.pop(best_fit_index)
            else:
                run = self.open(max(remaining // (self._capacity // length), 1))
            per_sequence = min(run.room // length, remaining)
            self.release(
                *self._place(
                    run, length, min(run.count, remaining // per_sequence), per_sequence
                )
            )

    def _place(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add ``per_sequence`` items to each of a run's first ``num_sequences``. Return the updated and remaining runs."""
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_sequences * per_sequence,
                run.first,
                per_sequence,
                offset,
            )
        )
        self._placed[length] += num_sequences * per_sequence
        updated_run = _SequenceRun(
            run.room - per_sequence * length, run.first, num_sequences
        )
        return updated_run, _SequenceRun(
            run.room, run.first + num_sequences, run.count - num_sequences
        )
