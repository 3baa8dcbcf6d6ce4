"""Plan the rebalancing of shards to new capacities as a minimum-cost flow problem.

The network has a node for each old shard, new shard and zone, so it scales with the shard count rather than the data
volume. Bytes that stay in place cost nothing. Moved bytes pass through their zone's hub, and through a global hub if
they cross zones. The hubs avoid the need for an edge between every pair of old and new shards.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

Giver = TypeVar("Giver")
Taker = TypeVar("Taker")


class Transfer(NamedTuple):
    """An assignment of ``size`` bytes from shard ``old`` to shard ``new``. No data moves if the two are equal."""

    old: int
    new: int
    size: int


@dataclass(eq=False)
class Edge:
    head: Hashable
    spare: int
    cost: int
    reverse: "Edge" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        return self.reverse.spare


class FlowNetwork:
    """A flow network solved with the primal-dual method, which saturates all shortest paths in each phase."""

    def __init__(self) -> None:
        self._edges: dict[Hashable, list[Edge]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> Edge:
        forward = Edge(head, capacity, cost)
        backward = Edge(tail, 0, -cost)
        forward.reverse, backward.reverse = backward, forward
        self._edges[tail].append(forward)
        self._edges[head].append(backward)
        return forward

    def send_all(self, source: Hashable, sink: Hashable) -> None:
        """Compute a minimum-cost maximum flow, updating the edges in place."""
        while sink in (distances := self._distances(source)):
            admissible = {
                node: [
                    edge
                    for edge in self._edges[node]
                    if distances.get(edge.head) == (cost + edge.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            while self._push(admissible, source, sink, float("inf")):
                pass

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum cost to each reachable node and the fewest hops at that cost (Bellman-Ford)."""
        distances, frontier = {source: (0, 0)}, [source]
        while frontier:
            relaxed = {}
            for node in frontier:
                for edge in self._edges[node]:
                    candidate = (distances[node][0] + edge.cost, distances[node][1] + 1)
                    if edge.spare and (
                        edge.head not in distances or candidate < distances[edge.head]
                    ):
                        distances[edge.head] = relaxed[edge.head] = candidate
            frontier = list(relaxed)
        return distances

    def _push(
        self,
        admissible: dict[Hashable, list[Edge]],
        node: Hashable,
        sink: Hashable,
        limit: float,
    ) -> int:
        """Push the bottleneck flow along one augmenting path, pruning dead-end edges."""
        if node == sink:
            return limit
        while admissible[node]:
            edge = admissible[node][-1]
            if edge.spare and (
                pushed := self._push(
                    admissible, edge.head, sink, min(limit, edge.spare)
                )
            ):
                edge.spare -= pushed
                edge.reverse.spare += pushed
                return pushed
            admissible[node].pop()
        return 0


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    get_zone: Callable[[int], Hashable] = lambda shard: 0,
) -> list[Transfer]:
    """Plan transfers that fit all bytes within ``capacities``, minimizing bytes moved and then cross-zone bytes."""
    total = sum(sizes.values())
    if total > sum(capacities):
        raise ValueError(
            f"the new shards hold {sum(capacities)} bytes, but there are {total}"
        )
    network = FlowNetwork()
    for old, size in sizes.items():
        network.connect("source", ("old", old), size)
    for new, capacity in enumerate(capacities):
        network.connect(("new", new), "sink", capacity)
    stay_edges = {
        old: network.connect(("old", old), ("new", old), total)
        for old in sizes
        if 0 <= old < len(capacities)
    }
    out_edges = {
        old: network.connect(("old", old), ("zone", get_zone(old)), total, 2)
        for old in sizes
    }
    in_edges = {
        new: network.connect(("zone", get_zone(new)), ("new", new), total)
        for new in range(len(capacities))
    }
    zones = dict.fromkeys(map(get_zone, [*out_edges, *in_edges]))
    for zone in zones:
        network.connect(("zone", zone), "between zones", total, 1)
        network.connect("between zones", ("zone", zone), total)
    network.send_all("source", "sink")

    supply, demand = (
        _flows_by_zone(edges, get_zone) for edges in (out_edges, in_edges)
    )
    transfers = [
        (shard, shard, edge.flow) for shard, edge in stay_edges.items() if edge.flow
    ]
    for zone in zones:
        transfers += match_supply_to_demand(supply[zone], demand[zone])
    transfers += match_supply_to_demand(
        *(
            deque(flow for zone in zones for flow in unmatched[zone])
            for unmatched in (supply, demand)
        )
    )
    return [Transfer(*transfer) for transfer in transfers]


def match_supply_to_demand(
    supply: deque[tuple[Giver, int]], demand: deque[tuple[Taker, int]]
) -> Iterator[tuple[Giver, Taker, int]]:
    """Match supply to demand in FIFO order. Unmatched amounts remain in the queues."""
    while supply and demand:
        (supplier, available), (consumer, required) = supply.popleft(), demand.popleft()
        amount = min(available, required)
        if available > amount:
            supply.appendleft((supplier, available - amount))
        if required > amount:
            demand.appendleft((consumer, required - amount))
        yield supplier, consumer, amount


def _flows_by_zone(
    edges: Mapping[int, Edge], get_zone: Callable[[int], Hashable]
) -> dict[Hashable, deque]:
    flows = defaultdict(deque)
    for shard, edge in edges.items():
        if edge.flow:
            flows[get_zone(shard)].append((shard, edge.flow))
    return flows
