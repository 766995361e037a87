"""Brute-force clustering of sets by Jaccard similarity."""

from fractions import Fraction
from itertools import combinations


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if components.setdefault(a, {a}) is not components.setdefault(b, {b}):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    sets: list[tuple[int | None, set]], threshold: Fraction
) -> list[tuple]:
    """Return each row's id, its set size, and the smallest id in its connected component."""
    valid_sets = [
        (doc_id, items) for doc_id, items in sets if doc_id is not None and items
    ]
    candidate_pairs = (
        (a, b, x, y)
        for (a, x), (b, y) in combinations(valid_sets, 2)
        if not x.isdisjoint(y)
    )
    roots = find_connected_components(
        [
            (a, b)
            for a, b, x, y in candidate_pairs
            if len(x & y) >= threshold * len(x | y)
        ]
    )
    return [(doc_id, len(items), roots.get(doc_id, doc_id)) for doc_id, items in sets]
