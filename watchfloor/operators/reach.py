"""Iterative graph reachability, using one join per hop."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from watchfloor.functions.sql import named_aggregates, named
from watchfloor.operators.lookup import LookupTable


def find_reachable_nodes(
    seeds_df: DataFrame,
    expand: Callable[[LookupTable], DataFrame],
    keys: Sequence[str],
    max_hops: int,
) -> DataFrame:
    """Return each node within ``max_hops`` of the seeds, with its minimum ``hops`` and ``arrival``.

    Only nodes discovered or improved by the previous hop are expanded, so cycles need no special
    handling. The state is checkpointed after each hop.

    Args:
        seeds_df: One row per starting node, with ``keys`` and ``arrival``. The arrival is any
            orderable value, such as a timestamp, or a constant if only the hop count matters.
        expand: Returns the ``keys`` and ``arrival`` of the nodes one hop beyond a frontier.
    """

    def with_hop_state(nodes_df: DataFrame, hop: int) -> DataFrame:
        return nodes_df.selectExpr(
            *keys, *named(hops=str(hop), best=f"struct(arrival, {hop} AS hop)")
        )

    visited = LookupTable.of(with_hop_state(seeds_df, 0), improved="count(*)")
    for hop in range(1, max_hops + 1):
        if not visited.figures["improved"]:
            break
        frontier = visited.narrowed(f"best.hop = {hop - 1}", *keys, "best.arrival")
        visited = LookupTable.of(
            visited.rows.union(with_hop_state(expand(frontier), hop))
            .groupBy(*keys)
            .agg(*named_aggregates(hops="min(hops)", best="min(best)")),
            improved=f"count_if(best.hop = {hop})",
        )
    return visited.rows.selectExpr(*keys, "best.arrival", "hops")
