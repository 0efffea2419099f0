"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin ID, with IDs contiguous from 0. The genes are whole bins,
because item-level operators would break up the well-filled bins that make a packing good.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
MAX_INJECTED_BINS = 3
MAX_ELIMINATED_BINS = 4


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths``, none of which may exceed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, bins: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins. Ties favour uneven loads, which are closer to emptying a bin."""
        loads = self.loads(bins)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return a lower bound on the number of bins (Martello and Toth, 1990)."""
        lengths = np.sort(self.lengths)
        capacity = self.capacity
        prefix_sums = np.append(0, np.cumsum(lengths))
        thresholds = np.append(0, lengths[2 * lengths <= capacity])
        start = np.searchsorted(lengths, thresholds)
        end = np.searchsorted(lengths, capacity - thresholds, "right")
        bounds = (
            len(lengths) - end - (prefix_sums[start] - prefix_sums[end]) // capacity
        )
        return max(bounds.max(), np.count_nonzero(2 * lengths > capacity))

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial packing using best-fit decreasing, with the sort order perturbed by ``noise``."""
        order = np.argsort(
            -self.lengths * self.random.lognormal(0, noise, len(self.lengths)),
            kind="stable",
        )
        return self._best_fit(np.full(len(order), UNPLACED, np.int32), order)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the recipient's bins that share items with them, and repair."""
        loads = self.loads(donor)
        donor_bins = self.random.choice(
            np.flatnonzero(loads >= np.median(loads)), MAX_INJECTED_BINS
        )
        is_injected = np.isin(donor, donor_bins)
        child = np.where(
            np.isin(recipient, recipient[is_injected]), UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self._repair(child)

    def mutation(self, bins: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by unused capacity, and reinsert their items."""
        slack = self.capacity - self.loads(bins) + 0.1
        eliminated_bins = self.random.choice(
            len(slack), MAX_ELIMINATED_BINS, p=slack / slack.sum()
        )
        return self._repair(np.where(np.isin(bins, eliminated_bins), UNPLACED, bins))

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve and return the top ``population_size`` packings, best first. Stop early at the lower bound."""
        packings_by_cost = {
            self.cost(bins): bins for bins in sorted(population, key=np.ndarray.tobytes)
        }
        lower_bound = self.fewest_bins()
        for _ in range(n_children):
            costs = sorted(packings_by_cost)[:population_size]
            if costs[0][0] <= lower_bound:
                return [packings_by_cost[costs[0]]]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            cost_a, cost_b, donor_cost = (
                costs[i] for i in self.random.integers(len(costs), size=3)
            )
            child = self.mutation(
                self.crossover(
                    packings_by_cost[min(cost_a, cost_b)], packings_by_cost[donor_cost]
                )
            )
            packings_by_cost[self.cost(child)] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def _repair(self, bins: np.ndarray) -> np.ndarray:
        """Reinsert unplaced items, first swapping each with a shorter item if that fills a bin better."""
        new_bin_ids = np.cumsum(np.bincount(bins + 1)[1:] > 0) - 1
        bins = np.append(new_bin_ids, UNPLACED).astype(np.int32)[bins]
        slack = np.append(self.capacity - self.loads(bins), 0)
        movable = np.flatnonzero(slack[bins] > 0)
        for item in self._displaced(bins):
            gains = self.lengths[item] - self.lengths[movable]
            new_slack = slack[bins[movable]] - gains
            if len(candidates := np.flatnonzero((gains > 0) & (new_slack >= 0))):
                best = candidates[new_slack[candidates].argmin()]
                bins[item], bins[movable[best]] = bins[movable[best]], UNPLACED
                slack[bins[item]], movable[best] = new_slack[best], item
        return self._best_fit(bins, self._displaced(bins))

    def _displaced(self, bins: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(bins == UNPLACED)
        return items[np.argsort(-self.lengths[items], kind="stable")]

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if there is none."""
        slack = self.capacity - self.loads(bins)
        n_bins = len(slack)
        open_bin_ids = np.flatnonzero(slack)
        open_bins = sorted(zip(slack[open_bin_ids].tolist(), open_bin_ids.tolist()))
        assignments = []
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
            assignments.append(bin_id)
        bins[items] = assignments
        return bins
