"""Minimum-cost binary labeling of graph nodes, solved as a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favor the smallest source side.

    ``terminal_capacities[i]`` is node i's capacity from the source if positive, or to the sink if negative. Each edge
    ``(a, b, capacity)`` is undirected. Flow is pushed along shortest augmenting paths. When a search cannot reach
    the sink, every node it visited is on the source side, so later searches skip those nodes.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        """Return the edges of a shortest path to the sink in reverse order, using breadth-first search."""
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = [(predecessors[node], node)]
                while (node := predecessors[node]) != start:
                    path.append((predecessors[node], node))
                return path
            for neighbor, capacity in residual[node].items():
                if (
                    capacity
                    and neighbor not in predecessors
                    and not on_source_side[neighbor]
                ):
                    predecessors[neighbor] = node
                    queue.append(neighbor)
        for node in queue:
            on_source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start], excess[end] = excess[start] - flow, excess[end] + flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
