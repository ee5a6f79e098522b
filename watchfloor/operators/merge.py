"""Upserts and change feeds, implemented as transformations of table snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import MapType

from watchfloor.functions.sql import named, struct_of, case_of


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str] | None = None,
    condition: str = "true",
    **helper_exprs: str,
) -> DataFrame:
    """Return the upserted table, with ``merge_action`` set to inserted, updated or kept.

    Keys must be unique on both sides and are compared with null-safe equality. In ``assignments``
    and ``condition``, ``old`` is the matched target row and ``new`` is the source row.

    Args:
        assignments: The columns to update on a match. If omitted, the whole row is replaced.
        condition: The predicate a match must satisfy to be updated.
        helper_exprs: Named expressions over the matched rows, for reuse across assignments.
    """
    columns = [name for name in target_df.columns if name != "merge_action"]
    update_expr = "new"
    if assignments is not None:
        update_expr = struct_of(
            **{name: assignments.get(name, f"old.{name}") for name in columns}
        )
    action_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN new IS NOT NULL AND ({condition}) THEN 'updated' ELSE 'kept' END"""
    result_expr = case_of(
        "merge_action", {"inserted": "new", "kept": "old"}, update_expr
    )
    return (
        _join_snapshots(target_df, source_df, keys, columns)
        .selectExpr(
            *named(**helper_exprs, merge_action=action_expr, surviving=result_expr)
        )
        .selectExpr("surviving.*", "merge_action")
    )


def build_sum_assignments(*columns: str) -> dict[str, str]:
    """Build assignments that sum old and new values. The sum is null only if both are null."""
    return {
        name: f"coalesce(old.{name} + new.{name}, old.{name}, new.{name})"
        for name in columns
    }


def compute_change_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row-level changes from ``old_df`` to ``new_df``.

    ``change_type`` is insert, delete, or an update_preimage and update_postimage pair for a row
    that differs in any column. Unchanged rows are omitted.
    """

    def build_comparable_struct(side: str) -> str:
        field_exprs = (
            (
                f"array_sort(map_entries({side}.{field.name}))"
                if isinstance(field.dataType, MapType)
                else f"{side}.{field.name}"
            )
            for field in new_df.schema
        )
        return f"struct({', '.join(field_exprs)})"

    change_types = f"""CASE WHEN old IS NULL THEN array('insert')
                     WHEN new IS NULL THEN array('delete')
                     WHEN {build_comparable_struct("old")} != {build_comparable_struct("new")}
                     THEN array('update_preimage', 'update_postimage') END"""
    return (
        _join_snapshots(old_df, new_df, keys, new_df.columns)
        .selectExpr("*", f"explode({change_types}) AS change_type")
        .selectExpr(
            "change_type",
            "if(change_type IN ('delete', 'update_preimage'), old, new) AS image",
        )
        .selectExpr("image.*", "change_type")
    )


def _join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots as ``old`` and ``new`` structs, null where a key is missing."""
    row = f"struct({', '.join(columns)})"
    keys_match = expr(" AND ".join(f"old.{key} <=> new.{key}" for key in keys))
    return old_df.selectExpr(f"{row} AS old").join(
        new_df.selectExpr(f"{row} AS new"), keys_match, "full"
    )
