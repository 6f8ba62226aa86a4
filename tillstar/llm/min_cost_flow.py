"""Minimum-cost maximum flow solver for the small network built from source mixing aggregates.

Uses the primal-dual method: compute shortest distances in the residual network, saturate all
shortest paths, and repeat. Ties on cost go to the path with fewer arcs, which rules out cycles.
"""

from collections import defaultdict, deque
from collections.abc import Hashable


class FlowNetwork:
    """A network with integer capacities and non-negative costs. Arc `i ^ 1` reverses arc `i`."""

    def __init__(self) -> None:
        self._leaving: dict[Hashable, list[int]] = defaultdict(list)
        self._head: list[Hashable] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def add_arc(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> int:
        arc = len(self._head)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc ^ 1)
        self._head += [head, tail]
        self._room += [capacity, 0]
        self._cost += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        return self._room[arc ^ 1]

    def solve(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow from `source` to `sink`."""
        while sink in (distances := self._distances(source)):
            self._fill_cheapest_paths(source, sink, distances)

    def _across(self, arc: int, distance: tuple[int, int]) -> tuple[int, int]:
        return distance[0] + self._cost[arc], distance[1] + 1

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the shortest-path (cost, hops) to each node reachable in the residual network."""
        distances = {source: (0, 0)}
        queue = deque([(source, (0, 0))])
        while queue:
            node, distance = queue.popleft()
            if distance != distances[node]:
                continue
            for arc in self._leaving[node]:
                head = self._head[arc]
                new_distance = self._across(arc, distance)
                if self._room[arc] and (
                    head not in distances or new_distance < distances[head]
                ):
                    distances[head] = new_distance
                    queue.append((head, new_distance))
        return distances

    def _fill_cheapest_paths(
        self, source: Hashable, sink: Hashable, distances: dict
    ) -> None:
        admissible_arcs = {
            node: [
                arc
                for arc in self._leaving[node]
                if distances.get(self._head[arc]) == self._across(arc, distance)
            ]
            for node, distance in distances.items()
        }
        path: list[int] = []
        while admissible_arcs[source]:
            node = self._head[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                path = []
            elif not admissible_arcs[node]:
                admissible_arcs[self._head[path.pop() ^ 1]].pop()
            elif self._room[admissible_arcs[node][-1]]:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()
