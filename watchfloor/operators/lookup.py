"""Skew-tolerant joins between a large fact table and a smaller lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from watchfloor.storage.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.watchfloor.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
_SALT_BUCKETS = 16
# A key with more lookup rows than this fans out enough to justify splitting it across tasks.
_HOT_KEY_THRESHOLD = 64


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting ``fact_df`` to spread each key across tasks.

    Salting also gives the join its own shuffle, which adaptive query execution (AQE) can split
    further. AQE does not handle skew in a shuffle shared with an adjacent aggregation.
    """
    salted_df = fact_df.selectExpr(
        "*", f"spark_partition_id() % {_SALT_BUCKETS} AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def fan_out_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join to a materialized table that is too large to replicate for every salt bucket.

    AQE splits keys with many fact rows, but does not detect keys whose many rows in ``lookup_df``
    turn a small input into a large output. Only those keys are salted, in proportion to their size.
    """
    hot_keys = LookupTable.of(
        lookup_df.groupBy(*on)
        .count()
        .filter(f"count > {_HOT_KEY_THRESHOLD}")
        .selectExpr(
            *on,
            f"int(least(ceil(count / {_HOT_KEY_THRESHOLD}), {_SALT_BUCKETS})) AS _salts",
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return hot_keys.join(df, on, "left").selectExpr(
            "* EXCEPT (_salts)", f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(fact_df, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A materialized table whose measured size determines the join strategy."""

    rows: DataFrame
    fits_broadcast: bool
    figures: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **metric_exprs: str) -> LookupTable:
        """Materialize ``df``, computing the small aggregates ``metric_exprs`` in the same pass."""
        size_expr = "sum(octet_length(to_json(struct(*))))"
        materialized_df, metrics = materialize_with_metrics(
            df, row_count="count(*)", size_bytes=size_expr, **metric_exprs
        )
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        return cls(materialized_df, (metrics["size_bytes"] or 0) <= int(limit), metrics)

    @property
    def is_empty(self) -> bool:
        return self.figures["row_count"] == 0

    def narrowed(self, condition: str, *columns: str) -> LookupTable:
        """Filter and project the table, keeping the original size as an upper bound."""
        return replace(self, rows=self.rows.filter(condition).selectExpr(*columns))

    def join(
        self, fact_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``fact_df`` to this table, using a broadcast if it fits and salting otherwise."""
        if self.fits_broadcast:
            return fact_df.join(broadcast(self.rows), list(on), how)
        return salted_join(fact_df, self.rows, on, how)

    def among(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Semi join ``df`` to this table. A unique key cannot be skewed, so it is not salted."""
        keys_df = broadcast(self.rows) if self.fits_broadcast else self.rows
        return df.join(keys_df, list(key), "left_semi")
