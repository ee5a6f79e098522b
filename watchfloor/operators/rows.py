"""Projection, union and deduplication helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from watchfloor.functions.sql import named_aggregates, nulls_last, struct_of


def with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining every column it references, which
    repeats a split or JSON parse for each reference. A generator blocks this inlining while still
    allowing predicate pushdown on the other columns.
    """
    return rows.selectExpr("*", f"inline(array({struct_of(**columns)}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls last, with per-key ``aggregates``.

    An aggregate replaces any column of the same name. Partial aggregation runs before the shuffle,
    so a key may have any number of rows.
    """
    return _deduplicate_by_key(rows, keys, "min_by", nulls_last(*order_by), aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row per key. Nulls sort first."""
    return _deduplicate_by_key(
        rows, keys, "max_by", f"struct({', '.join(order_by)})", aggregates
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    sort_key: str,
    aggregates: dict[str, str],
) -> DataFrame:
    value_cols = ", ".join(
        f"`{name}`" for name in rows.columns if name not in {*keys, *aggregates}
    )
    selected_row = f"{agg_func}(struct({value_cols}), {sort_key})"
    return (
        rows.groupBy(*keys)
        .agg(*named_aggregates(_chosen=selected_row, **aggregates))
        .selectExpr(*keys, "_chosen.*", *aggregates)
    )
