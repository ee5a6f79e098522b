"""Aggregate a DataFrame by several independent dimensions in a single pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from watchfloor.functions.sql import map_of, named_aggregates


def aggregate_by_dimensions(
    df: DataFrame, dimensions: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Aggregate by ``dimension`` and ``group_value``. Each input row counts once per dimension."""
    return (
        df.selectExpr(
            "*", f"explode({map_of(**dimensions)}) AS (dimension, group_value)"
        )
        .groupBy("dimension", "group_value")
        .agg(*named_aggregates(**aggregates))
    )
