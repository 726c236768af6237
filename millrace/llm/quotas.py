"""Per-source token quotas and their allocation. Operates on totals per membership pattern, not on rows."""

from collections import deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times a pattern's marginal token cost increases in each pass over its documents.
COST_STEPS = 16


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, cap each source at ``max_repeats`` times its size, and redistribute the excess."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    budget = Fraction(total)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = min(
            budget * active_weights[source] / weight_left, max_repeats * sizes[source]
        )
        targets[source], budget, weight_left = (
            float(share),
            budget - share,
            weight_left - active_weights[source],
        )
    return targets


def allocate_tokens(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, dict[Pattern, int]]:
    """Allocate tokens from patterns to sources by solving a min-cost max-flow problem.

    A pattern can supply any of its sources, with a total capacity of ``max_repeats`` times its size. Token cost is
    convex in how often the pattern's documents have been used, so shared documents go to the source with the fewest of
    its own, and no document is repeated while a cheaper pattern is available.

    Only the arcs into patterns have a cost, so the successive shortest path algorithm reduces to visiting the cost
    steps in ascending order and augmenting until each is saturated.
    """
    flow = {source: {} for source in quotas}
    demand = dict(quotas)
    used = dict.fromkeys(pattern_sizes, 0)
    blocked = set()
    for step in range(1, COST_STEPS * max_repeats + 1):
        for pattern, size in pattern_sizes.items():
            while (residual := size * step // COST_STEPS - used[pattern]) and (
                path := _augmenting_path(pattern, flow, demand, blocked)
            ):
                back_arcs = [
                    (source, successor)
                    for (_, source), (successor, _) in zip(path, path[1:])
                ]
                delta = min(
                    residual,
                    demand[path[-1][1]],
                    *(flow[source][successor] for source, successor in back_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] = flow[source].get(supplier, 0) + delta
                for source, successor in back_arcs:
                    flow[source][successor] -= delta
                    if not flow[source][successor]:
                        del flow[source][successor]
                used[pattern] += delta
                demand[path[-1][1]] -= delta
    return flow


def _augmenting_path(
    pattern: Pattern,
    flow: Mapping[Source, Mapping[Pattern, int]],
    demand: Mapping[Source, int],
    blocked: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path of (supplier, source) arcs to a source with unmet demand, using breadth-first search.

    Each saturated source on the path returns flow to the next supplier. If no path exists, the visited sources can
    never reach unmet demand, so they are added to ``blocked`` and an empty list is returned.
    """
    visited, queue = set(), deque([([], [pattern])])
    while queue:
        path, suppliers = queue.popleft()
        for supplier in suppliers:
            for source in supplier:
                if demand[source]:
                    return [*path, (supplier, source)]
                if source not in visited and source not in blocked:
                    visited.add(source)
                    queue.append(([*path, (supplier, source)], flow[source]))
    blocked |= visited
    return []
