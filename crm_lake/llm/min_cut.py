"""Compute the minimum cut of a page's block graph using maximum flow."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the sink side.

    A positive terminal is the capacity from the source to that node; a negative one is the capacity from the node
    to the sink. Edges (a, b, capacity) are undirected. Flow is pushed along shortest augmenting paths from each node
    in turn. If a BFS cannot reach the sink, all visited nodes are marked source-side and skipped by later searches.
    """
    excess = list(terminals)
    on_source_side = [False] * len(terminals)
    residual = [{} for _ in terminals]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, queue = {start: None}, deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not on_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], queue[0]
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start], -excess[queue[0]], *(residual[a][b] for a, b in path)
            )
            excess[start] -= flow
            excess[queue[0]] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
