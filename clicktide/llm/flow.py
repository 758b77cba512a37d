"""Allocate tokens from shared pools to per-source quotas using min-cost flow."""

from collections.abc import Hashable, Mapping, Sequence

# Each pass over a pool is split into this many steps of increasing cost.
STEPS_PER_PASS = 8


def route_tokens[Source: Hashable](
    pools: Mapping[Sequence[Source], int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Sequence[Source], dict[Source, int]]:
    """Return the token count allocated from each pool to each source. Pools are keyed by the sources sharing them.

    Fills as much of the quotas as ``max_passes`` over each pool allow, at minimum cost, where a token in a pool's
    k-th step costs k. Only these supply arcs have a cost, so any augmenting path from the cheapest step with
    residual capacity is a shortest one. Successive shortest paths therefore reduces to saturating the steps in order.
    """
    flows = {pool: dict.fromkeys(pool, 0) for pool in pools}
    remaining_quotas = {
        source: quotas.get(source, 0) for pool in pools for source in pool
    }
    pools_by_source = {source: [] for source in remaining_quotas}
    for pool in pools:
        for source in pool:
            pools_by_source[source].append(pool)

    def find_augmenting_path(start_pool: Sequence[Source]) -> list[tuple] | None:
        """Return a BFS path as (pool, source) arcs, last to first. Each source releases flow from the next pool."""
        predecessors, queue, visited = {start_pool: None}, [start_pool], set()
        for pool in queue:
            for source in pool:
                if remaining_quotas[source]:
                    path = [(pool, source)]
                    while arc := predecessors[path[-1][0]]:
                        path.append(arc)
                    return path
                if source not in visited:
                    visited.add(source)
                    next_pools = [
                        other
                        for other in pools_by_source[source]
                        if flows[other][source] and other not in predecessors
                    ]
                    predecessors |= dict.fromkeys(next_pools, (pool, source))
                    queue += next_pools
        return None

    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for start_pool, pool_size in pools.items():
            residual_capacity = pool_size * step // STEPS_PER_PASS - sum(
                flows[start_pool].values()
            )
            while residual_capacity and (path := find_augmenting_path(start_pool)):
                reverse_arcs = [
                    (pool, source)
                    for (pool, _), (_, source) in zip(path, path[1:], strict=False)
                ]
                bottleneck = min(
                    residual_capacity,
                    remaining_quotas[path[0][1]],
                    *(flows[pool][source] for pool, source in reverse_arcs),
                )
                for pool, source in path:
                    flows[pool][source] += bottleneck
                for pool, source in reverse_arcs:
                    flows[pool][source] -= bottleneck
                remaining_quotas[path[0][1]] -= bottleneck
                residual_capacity -= bottleneck
    return flows
