"""Minimum s-t cut of a small graph (minimum-cost binary node labelling), computed by maximum flow."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the sink side.

    A positive terminal capacity is the capacity from the source to the node, and a negative one is the capacity from
    the node to the sink. Edges are undirected. Each node's supply is pushed along shortest augmenting paths. When no
    path remains, every node it reaches is permanently disconnected from the sink and is skipped in later searches.
    """
    supply = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    for node in range(len(supply)):
        while supply[node] > 0 and not on_source_side[node]:
            end, predecessors = _find_augmenting_path(
                node, residual, supply, on_source_side
            )
            if end is None:
                for visited_node in predecessors:
                    on_source_side[visited_node] = True
                break
            path = [end]
            while path[-1] != node:
                path.append(predecessors[path[-1]])
            path_edges = list(itertools.pairwise(reversed(path)))
            flow = min(
                supply[node], -supply[end], *(residual[u][v] for u, v in path_edges)
            )
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            supply[node] -= flow
            supply[end] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    supply: list[int],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Run a breadth-first search for a node with remaining capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if supply[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors
