"""BagMinHash (Ertl, 2018): signatures whose per-slot collision probability is the weighted Jaccard similarity.

A weight is an integer number of levels. Each level of each element has a unit-rate Poisson process whose points
are assigned to random signature slots. Each slot keeps the earliest point among the levels the bag's weights cover.

To avoid iterating over levels, they are arranged in binary trees over the ranges (0, 1], (1, 2], (2, 4], (4, 8] and
so on, where a node's process is the superposition of its children's. A node is split only if its first point is
early enough to affect the signature, so the cost is logarithmic in the weight. Random numbers depend only on the
element and node, never on the weight, which makes the signatures of different bags comparable.
"""

import math
from typing import NamedTuple

import numpy as np

from voltmart.llm.word_stream import expand_run_lengths

_EMPTY_SENTINEL = np.uint64(2**64 - 1)
# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Target batch size: when few processes remain active, each draws several points per iteration.
_POINTS_PER_BATCH = 16384


class Bags(NamedTuple):
    """A batch of `count` multisets, with a (bag index, hash, positive weight) entry per distinct element per bag."""

    count: int
    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray


class _Processes(NamedTuple):
    """Poisson processes over the levels (low, low + rate] of batch entries; `time` is the next arrival time."""

    entry: np.ndarray
    low: np.ndarray
    rate: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(field[indices] for field in self))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with pseudorandom output."""
    values = (values ^ values >> np.uint64(30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` 32-bit values per bag. All empty bags get the same signature.

    Points are drawn up to a time horizon by which every slot is likely to be filled, after which later points
    cannot change the result. For the few bags that still have an empty slot, retry with the horizon doubled.
    """
    min_points = np.full((bags.count, num_slots), _EMPTY_SENTINEL)
    horizon = (
        num_slots
        * (math.log(num_slots) + 3)
        / np.maximum(np.bincount(bags.bag, bags.weight, bags.count), 1)
    )
    while len(bags.bag):
        leaves = _find_leaves(bags, horizon[bags.bag])
        _draw_points(
            bags.bag[leaves.entry], leaves.state, leaves.time, horizon, min_points
        )
        needs_retry = (min_points == _EMPTY_SENTINEL).any(axis=1)[bags.bag]
        bags = Bags(
            bags.count,
            bags.bag[needs_retry],
            bags.element[needs_retry],
            bags.weight[needs_retry],
        )
        horizon = horizon * 2
    return min_points.astype(np.uint32)


def _find_leaves(bags: Bags, horizon: np.ndarray) -> _Processes:
    """Find the leaf (single-level) processes within each entry's weight that have a point within its horizon."""
    entry, tree_index = expand_run_lengths(np.frexp(bags.weight - 1)[1] + 1)
    low = (1 << tree_index) >> 1
    nodes = _start_processes(bags, entry, low, np.maximum(low, 1), 0.0)
    leaves = []
    while len(nodes.entry):
        is_relevant = (nodes.time <= horizon[nodes.entry]) & (
            nodes.low < bags.weight[nodes.entry]
        )
        leaves.append(nodes.where(is_relevant & (nodes.rate == 1)))
        nodes = _split_nodes(bags, nodes.where(is_relevant & (nodes.rate > 1)))
    return _concat_processes(leaves)


def _split_nodes(bags: Bags, nodes: _Processes) -> _Processes:
    """Split each node in two. A random child inherits its point, and the other starts a new process at that time."""
    child_rate = nodes.rate >> 1
    state = nodes.state + SPLITMIX_GAMMA
    is_upper = (mix64(state) >> np.uint64(63)).view(np.int64)
    inheriting_children = _Processes(
        nodes.entry, nodes.low + child_rate * is_upper, child_rate, state, nodes.time
    )
    return _concat_processes(
        [
            inheriting_children,
            _start_processes(
                bags,
                nodes.entry,
                nodes.low + child_rate * (1 - is_upper),
                child_rate,
                nodes.time,
            ),
        ]
    )


def _start_processes(
    bags: Bags,
    entry: np.ndarray,
    low: np.ndarray,
    rate: np.ndarray,
    start_time: np.ndarray | float,
) -> _Processes:
    node_id = (2 * low + rate).view(np.uint64)
    state = mix64(bags.element[entry] + mix64(node_id))
    return _Processes(
        entry, low, rate, state, start_time + _sample_exponential(state) / rate
    )


def _draw_points(
    bag: np.ndarray,
    state: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
    min_points: np.ndarray,
) -> None:
    """Advance unit-rate processes to their bags' horizons, storing each slot's earliest point in `min_points`.

    A point packs its time into the high 32 bits and a random ID into the low 32, so the minimum is the earliest.
    """
    num_slots = min_points.shape[1]
    while len(bag):
        points_per_process = min(max(_POINTS_PER_BATCH // len(bag), 1), num_slots)
        states = state[:, None] + SPLITMIX_GAMMA * np.arange(
            1, points_per_process + 1, dtype=np.uint64
        )
        random_bits = mix64(states)
        times = np.cumsum(
            np.hstack([time[:, None], _sample_exponential(random_bits)]), axis=1
        )
        point_ids = random_bits & np.uint64(0xFFFFFFFF)
        slots = bag[:, None] * num_slots + (
            point_ids * np.uint64(num_slots) >> np.uint64(32)
        ).view(np.int64)
        points = (
            times[:, :-1].astype(np.float32).view(np.uint32).astype(np.uint64)
            << np.uint64(32)
            | point_ids
        )
        within_horizon = times <= horizon[bag, None]
        np.minimum.at(
            min_points.reshape(-1),
            slots.ravel(),
            np.where(within_horizon[:, :-1], points, _EMPTY_SENTINEL).ravel(),
        )
        active = np.flatnonzero(within_horizon[:, -1])
        bag = bag[active]
        state = states[active, -1]
        time = times[active, -1]


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample exponential inter-arrival times with mean 1 from the high 32 bits of each random value."""
    return -np.log(((random_bits >> np.uint64(32)).view(np.int64) + 0.5) * 2.0**-32)


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts, strict=True)))
