"""Running totals, row numbers and as-of joins over groups of any size.

A window partitioned by key sorts each group in a single task. These operators instead split the
rows into range partitions of similar size on ``(keys, order_by)``. Each partition computes local
running values, which are combined with the group's aggregate from the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from watchfloor.functions.sql import named_aggregates, named
from watchfloor.operators.rows import union_all
from watchfloor.storage.scratch import materialize_with_metrics

# SQL that combines a partition's local running value with the carry-over from preceding partitions.
_COMBINE_TEMPLATES = {
    "sum": "{own} + coalesce({carried}, 0)",
    "min": "least({own}, {carried})",
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[Literal["sum", "min"], str]],
) -> DataFrame:
    """Add cumulative aggregates within each group, up to and including the current row.

    Args:
        order_by: Ascending sort expressions within a group. Tied rows stay in one partition, so
            the last expression should be a unique tiebreaker.
        aggregates: Maps each output column to its aggregate function and input expression.
    """
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order_by)
    partitioned_df = df.repartitionByRange(*map(expr, [*keys, *order_by]))
    # Range bounds are sampled, so materialize to keep them stable across both passes and retries.
    materialized_df, metrics = materialize_with_metrics(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"),
        several="max(_slice) > 0",
    )

    preceding_window = f"(PARTITION BY {keys_sql} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    local_window = f"(PARTITION BY _slice, {keys_sql} ORDER BY {order_sql} ROWS UNBOUNDED PRECEDING)"
    partition_aggs = {}
    carry_exprs = {}
    output_exprs = {}
    for name, (agg_func, value_expr) in aggregates.items():
        partition_aggs[name] = f"{agg_func}({value_expr})"
        carry_exprs[f"_carried_{name}"] = f"{agg_func}({name}) OVER {preceding_window}"
        output_exprs[name] = _COMBINE_TEMPLATES[agg_func].format(
            own=f"{agg_func}({value_expr}) OVER {local_window}",
            carried=f"if(_continued <=> struct({keys_sql}), _carried_{name}, NULL)",
        )

    # At most one row per partition, since only its first group can start in an earlier partition.
    carry_df = (
        materialized_df.groupBy("_slice", *keys)
        .agg(*named_aggregates(**partition_aggs))
        .selectExpr(
            "_slice",
            *named(
                _continued=f"struct({keys_sql})",
                _earlier=f"count(*) OVER {preceding_window}",
            ),
            *named(**carry_exprs),
        )
        .filter("_earlier > 0" if metrics["several"] else "false")
    )
    return materialized_df.join(broadcast(carry_df), "_slice", "left").selectExpr(
        *df.columns, *named(**output_exprs)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    return with_running_aggregates(df, keys, order_by, {output_col: ("sum", "1L")})


def as_of_join(
    probe_df: DataFrame,
    events_df: DataFrame,
    on: Sequence[str],
    probe_time: str,
    event_time: str,
    direction: Literal["at_or_before", "after"],
) -> DataFrame:
    """Left join each probe row to the nearest event with the same keys in the given ``direction``.

    Timestamp ties are broken by the event's other columns, ascending and in column order. Join keys
    and timestamps must not be null.
    """
    # A forward search is a backward search on negated time, ranked to exclude simultaneous events.
    sign, event_rank = {"at_or_before": (1, -1), "after": (-1, 1)}[direction]
    value_cols = ", ".join(name for name in events_df.columns if name not in on)
    probe_position = f"{sign} * unix_micros({probe_time})"
    event_position = f"{sign} * unix_micros({event_time})"
    probe_exprs = named(_position=probe_position, _rank="0", _probe="struct(*)")
    event_exprs = named(
        _position=event_position,
        _rank=str(event_rank),
        _event=f"struct(-({event_position}) AS remoteness, struct({value_cols}) AS columns)",
    )
    union_df = union_all(
        [
            probe_df.selectExpr(*on, *probe_exprs),
            events_df.selectExpr(*on, *event_exprs),
        ]
    )
    order_by = ["_position", "_rank", "xxhash64(_probe, _event)"]
    return (
        with_running_aggregates(union_df, on, order_by, {"_nearest": ("min", "_event")})
        .filter("_rank = 0")
        .selectExpr("_probe.*", "_nearest.columns.*")
    )
