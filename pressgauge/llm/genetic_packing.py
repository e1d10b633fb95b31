"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin, and its genes are whole bins. Items are indexed in descending
order of length, and bin ids are contiguous from 0.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_BIN_BITS = 32
_MAX_INJECTED_BINS = 24
_MAX_REMOVED_BINS = 8


class Island:
    """A small population of packings of the same items."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self._lengths, self._capacity = lengths, capacity
        self._random = np.random.default_rng(seed)
        self._fewest_possible = lower_bound(lengths, capacity)
        self._ranked: list[tuple[tuple[int, float], np.ndarray]] = []

    @property
    def packings(self) -> list[np.ndarray]:
        """The population, sorted by ascending cost."""
        return [packing for _, packing in self._ranked]

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing unless one with the same cost already exists, to preserve population diversity."""
        cost = self.cost(packing)
        if all(cost != existing_cost for existing_cost, _ in self._ranked):
            insort(self._ranked, (cost, packing), key=lambda entry: entry[0])

    def settle(self, population_size: int) -> None:
        """Initialise the population using best-fit decreasing, with increasing noise in the item order."""
        for noise in np.linspace(0, 0.5, population_size):
            self.admit(self._best_fit(np.full(len(self._lengths), _UNPLACED), noise))

    def evolve(self, num_offspring: int, population_size: int) -> None:
        """Generate offspring and keep the best ``population_size`` packings. Stop early at the bin count lower bound."""
        for _ in range(num_offspring):
            if self._ranked[0][0][0] == self._fewest_possible:
                break
            receiver, donor = self._random.integers(len(self._ranked), size=(2, 2)).min(
                axis=1
            )
            self.admit(self.cross(self._ranked[receiver][1], self._ranked[donor][1]))
            del self._ranked[population_size:]
        del self._ranked[population_size:]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost favouring fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = np.bincount(packing, self._lengths)
        return len(loads), -float(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, drop overlapping receiver bins and reinsert unplaced items.

        Donor bins are weighted by how much they increase the bin load of their items. As a mutation, some of the
        receiver's underfilled bins are also removed.
        """
        receiver_loads = np.bincount(receiver, self._lengths)
        donor_loads = np.bincount(donor, self._lengths)
        gain = np.bincount(donor, donor_loads[donor] - receiver_loads[receiver]).clip(
            min=0
        )
        well_filled = donor_loads >= np.median(donor_loads)
        moved_items = self._draw((gain + 0.1) * well_filled, _MAX_INJECTED_BINS)[donor]
        removed_bins = self._draw(
            self._capacity - receiver_loads + 0.1, _MAX_REMOVED_BINS
        )
        removed_bins[receiver[moved_items]] = True
        child = np.where(
            moved_items,
            len(receiver_loads) + donor,
            np.where(removed_bins[receiver], _UNPLACED, receiver),
        )
        return self._best_fit(child, self._random.choice([0, 0.1]))

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of 1 to ``max_bins`` bins, sampled with probability proportional to their weights."""
        mask = np.zeros(len(weights), bool)
        mask[
            self._random.choice(
                len(weights),
                self._random.integers(max_bins) + 1,
                p=weights / weights.sum(),
            )
        ] = True
        return mask

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item, roughly longest first, to the fullest bin it fits in, or else to a new bin."""
        placed = packing != _UNPLACED
        items = np.flatnonzero(~placed)
        items = items[
            np.argsort(
                -self._lengths[items] * self._random.lognormal(0, noise, len(items)),
                kind="stable",
            )
        ]
        slack = self._capacity - np.bincount(
            packing[placed], self._lengths[placed]
        ).astype(np.int64)
        usable = np.flatnonzero(
            (slack >= self._lengths[items].min(initial=self._capacity))
            & (slack < self._capacity)
        )
        # Encode each open bin as one integer (slack in the high bits, id in the low) to binary search for the best fit.
        open_bins = np.sort(slack[usable] << _BIN_BITS | usable).tolist()
        next_bin = len(slack)
        assignments = []
        for required_space in (self._lengths[items] << _BIN_BITS).tolist():
            index = bisect_left(open_bins, required_space)
            if index < len(open_bins):
                best_bin = open_bins.pop(index)
            else:
                best_bin = self._capacity << _BIN_BITS | next_bin
                next_bin = next_bin + 1
            insort(open_bins, best_bin - required_space)
            assignments.append(best_bin)
        packing[items] = np.array(assignments, np.int64) % (1 << _BIN_BITS)
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins (Martello and Toth, 1990).

    For any k, an item that leaves less than k free space cannot share its bin with an item of length k or more.
    """
    ordered = np.sort(lengths)
    prefix_sums = np.concatenate([[0], np.cumsum(ordered)])
    thresholds = np.append(ordered[2 * ordered <= capacity], 1)
    start = np.searchsorted(ordered, thresholds)
    large_start = np.searchsorted(ordered, capacity - thresholds, "right")
    bounds = (
        len(ordered)
        - large_start
        - (prefix_sums[start] - prefix_sums[large_start]) // capacity
    )
    return int(max(bounds.max(), np.count_nonzero(2 * ordered > capacity)))
