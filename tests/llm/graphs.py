"""Pure-Python reference implementation of connected components."""

from collections.abc import Iterable


def reference_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in pending_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
