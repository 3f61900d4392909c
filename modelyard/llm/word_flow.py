"""Per-source word quotas, and a min-cost flow that fills them from shared documents.

Documents with the same set of sources form a *pattern*, whose words can be allocated to any of those
sources. The cost of reading a pattern increases with every step, so the min-cost flow keeps repetition
as low and as even as the quotas allow. Only the arcs into the patterns have a cost, so successive
shortest paths reduces to adding each step's capacity in order and augmenting to a maximum flow.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

# Number of times the per-word cost increases during each pass over a pattern.
STEPS_PER_PASS = 16


def allocate_capped_budget(
    weights: Sequence[float], caps: Sequence[int], budget: Fraction | int
) -> list[Fraction]:
    """Split ``budget`` by weight, redistributing any excess over a cap among the remaining sources."""
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        targets[source] = min(
            Fraction(caps[source]), budget * shares[source] / remaining_weight
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def solve_word_allocation(
    patterns: Sequence[Sequence[int]],
    sizes: Sequence[int],
    quotas: Sequence[int],
    max_passes: int,
) -> list[dict[int, int]]:
    """Return the number of words each pattern allocates to each of its sources, as a min-cost max flow."""
    network = _FlowNetwork(patterns, quotas)
    for step in range(max_passes * STEPS_PER_PASS):
        if not any(network.lacking):
            break
        for pattern, size in enumerate(sizes):
            network.spare[pattern] += (
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            )
        exhausted: set[int] = set()
        for source in range(len(quotas)):
            while network.lacking[source] and source not in exhausted:
                network.augment(source, exhausted)
    return network.given


class _FlowNetwork:
    def __init__(self, patterns: Sequence[Sequence[int]], quotas: Sequence[int]):
        self.given = [dict.fromkeys(sources, 0) for sources in patterns]
        self.spare = [0] * len(patterns)
        self.lacking = list(quotas)
        self.patterns_of: list[list[int]] = [[] for _ in quotas]
        for pattern, sources in enumerate(patterns):
            for source in sources:
                self.patterns_of[source].append(pattern)

    def augment(self, target: int, exhausted: set[int]) -> None:
        """Push flow to ``target`` along augmenting paths found by a backward breadth-first search.

        A source is reached through a pattern whose words it could reassign to its predecessor.
        If no spare capacity is found, all visited sources are added to ``exhausted``.
        """
        predecessors: dict[int, tuple[int, int] | None] = {target: None}
        queue = [target]
        initial_deficit = self.lacking[target]
        for source in queue:
            for pattern in self.patterns_of[source]:
                if self.spare[pattern]:
                    self._push(pattern, source, predecessors)
                if not self.lacking[target]:
                    return
                for neighbour, num_words in self.given[pattern].items():
                    if (
                        num_words
                        and neighbour not in predecessors
                        and neighbour not in exhausted
                    ):
                        predecessors[neighbour] = pattern, source
                        queue.append(neighbour)
        if self.lacking[target] == initial_deficit:
            exhausted.update(queue)

    def _push(
        self, pattern: int, source: int, predecessors: dict[int, tuple[int, int] | None]
    ) -> None:
        transfers, current = [], source
        while predecessors[current]:
            shared_pattern, recipient = predecessors[current]
            transfers.append((self.given[shared_pattern], current, recipient))
            current = recipient
        bottleneck = min(
            self.spare[pattern],
            self.lacking[current],
            *(flows[donor] for flows, donor, _ in transfers),
        )
        self.spare[pattern] -= bottleneck
        self.given[pattern][source] += bottleneck
        for flows, donor, recipient in transfers:
            flows[donor] -= bottleneck
            flows[recipient] += bottleneck
        self.lacking[current] -= bottleneck
