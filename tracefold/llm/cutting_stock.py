"""Choose how to fill bins of one size from a stock of pieces, by column generation.

A pattern says how many pieces of each size go into one bin. A linear program
over few patterns gives prices to the sizes. A knapsack over these prices finds
the pattern that would help most, which joins the program, until the plan is within
a small share of a lower bound.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-3  # share of the bins that further patterns could still save


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable content of a bin and its value; ``values[s]`` is the price of size ``s``, -inf if there is none."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = values[1 : room + 1] + best[room - 1 :: -1][:room]
        size = int(totals.argmax())
        if totals[size] > best[room - 1]:
            best[room], last[room] = totals[size], size + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(capacity + 1, np.int64), capacity
    while room:
        if last[room]:
            pattern[last[room]] += 1
            room -= last[room]
        else:
            room -= 1
    return float(best[capacity]), pattern


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination.

    A few hundred rows at most. This runs in the process that started Spark,
    where a threaded BLAS can wait forever for threads lost in a fork, so there
    are no matrix products here.
    """
    size = len(matrix)
    both = np.hstack([matrix, np.eye(size)])
    for k in range(size):
        pivot = k + int(np.abs(both[k:, k]).argmax())
        both[[k, pivot]] = both[[pivot, k]]
        both[k] /= both[k, k]
        others = both[:, k].copy()
        others[k] = 0
        both -= others[:, None] * both[k]
    return both[:, size:]


def solve_program(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often each is used, as fractions, so that all pieces are placed in fewest bins.

    The first patterns come from filling bins greedily: each is used until one
    of its sizes runs out, and stands for that size from then on.
    """
    sizes = np.flatnonzero(demand)
    count = len(sizes)
    patterns = np.zeros((count, capacity + 1), np.int64)
    patterns[np.arange(count), sizes] = capacity // sizes
    left = demand.astype(float)
    while left.any():
        pattern = fill_bin(np.ceil(left).astype(np.int64), capacity)
        fits = np.flatnonzero(pattern)
        times = left[fits] / pattern[fits]
        out = fits[times.argmin()]
        left[fits] -= times.min() * pattern[fits]
        left[out] = 0
        left[left < 1e-6] = 0
        patterns[np.searchsorted(sizes, out)] = pattern
    inverse = _inverse(patterns[:, sizes].T.astype(float))
    used = (inverse * demand[sizes]).sum(axis=1)
    values = np.full(capacity + 1, -np.inf)
    fewest = (demand * np.arange(capacity + 1)).sum() / capacity  # no plan has fewer bins than full ones would be
    for _ in range(50 * count):
        values[sizes] = inverse.sum(axis=0)
        value, pattern = best_pattern(values, capacity)
        fewest = max(fewest, used.sum() / value)  # prices over the best value are a bound, too
        if used.sum() <= (1 + TOLERANCE) * fewest:
            break
        column = (inverse * pattern[sizes]).sum(axis=1)
        falls = column > 1e-9
        ratios = np.where(falls, np.maximum(used, 0) / np.where(falls, column, 1), np.inf)
        out = int(ratios.argmin())
        used = used - ratios[out] * column
        used[out] = ratios[out]
        inverse[out] /= column[out]
        others = np.arange(count) != out
        inverse[others] -= column[others, None] * inverse[out]
        patterns[out] = pattern
    return patterns, np.maximum(used, 0)


def fill_bin(left: np.ndarray, capacity: int) -> np.ndarray:
    """The largest piece left and what fills the rest of its bin best; ``left`` counts the pieces of each size."""
    pattern = np.zeros(capacity + 1, np.int64)
    largest = int(np.flatnonzero(left)[-1])
    pattern[largest] = 1
    room = capacity - largest
    reached = np.full(room + 1, -1)  # the last size added to reach each total
    reached[0] = 0
    totals = np.arange(room + 1)
    for size in np.flatnonzero(left[: room + 1])[::-1]:
        for _ in range(min(int(left[size]) - (size == largest), room // int(size))):
            new = totals[size:][(reached[size:] < 0) & (reached[:-size] >= 0)]
            if not len(new):
                break
            reached[new] = size
        if reached[room] >= 0:
            break
    total = int(np.flatnonzero(reached >= 0)[-1])
    while total:
        size = int(reached[total])
        if pattern[size] < left[size]:
            pattern[size] += 1
        total -= size
    return pattern


def plan_bins(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows, counts by size) and how many bins use each, so that every piece has exactly one place.

    ``demand[s]`` counts the pieces of size ``s``, from 1 to ``capacity``. The
    program's fractions are rounded down; the few pieces left over fill bins
    one at a time.
    """
    left = demand.astype(np.int64).copy()
    chosen: list[np.ndarray] = []
    times: list[int] = []
    if left.any():
        for pattern, used in zip(*solve_program(left, capacity)):
            fits = pattern > 0
            bins = min(int(used + 1e-6), int((left[fits] // pattern[fits]).min()))
            if bins:
                chosen.append(pattern)
                times.append(bins)
                left -= bins * pattern
    while left.any():
        pattern = fill_bin(left, capacity)
        fits = pattern > 0
        bins = max(1, int((left[fits] // pattern[fits]).min()))
        chosen.append(pattern)
        times.append(bins)
        left -= bins * pattern
    return np.array(chosen, np.int64).reshape(-1, capacity + 1), np.array(times, np.int64)
