"""Table maintenance and monitoring: compaction, change feeds and freshness."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.catalog import Catalog
from watchfloor.functions.sql import literal, named_aggregates
from watchfloor.functions.values import elapsed_units, utc_date
from watchfloor.operators.merge import compute_change_feed
from watchfloor.operators.rows import union_all
from watchfloor.storage.table import Table

# Tables in the pipeline from feeds and flows to notifications, each mapped to its write timestamp
# column and the unit used to report its age.
MONITORED_TABLES = {
    "raw_indicators": ("fetched_at", "hours"),
    "indicators": ("last_seen_at", "hours"),
    "aws_flows": ("ingested_at", "minutes"),
    "forwarding_log": ("forwarded_at", "minutes"),
}
_UNIT_SECONDS = {"minutes": 60, "hours": 3600}


def compact(table: Table, time_column: str, cluster_by: Sequence[str] = ()) -> int:
    """Compact rows appended since the last compaction into sorted files and return the row count.

    Rows are sorted by date, then ``cluster_by``, then time, so queries can use Parquet statistics
    to skip data by date and, within a date, by host or address. Streaming readers do not reprocess
    the rewritten rows. Timestamp statistics require the library's session settings.
    """
    date_expr = table.day() or utc_date(time_column)
    sort_keys = [expr(sql) for sql in (date_expr, *cluster_by, time_column)]

    def cluster_rows(df: DataFrame) -> DataFrame:
        # Break ties on the input partition ID so that skewed keys are spread across tasks.
        salted = df.selectExpr("*", "spark_partition_id() AS _split")
        repartitioned = salted.repartitionByRange(*sort_keys, "_split").drop("_split")
        return repartitioned.sortWithinPartitions(*sort_keys)

    return table.reorganize(cluster_rows).rows


def read_change_feed(
    table: Table,
    keys: Sequence[str],
    from_version: int,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return row-level changes from ``from_version`` onward, tagged with ``commit_version``.

    Args:
        columns: The columns to return and compare. Omit audit columns that change on every write.
    """

    def read_snapshot(version: int | None) -> DataFrame:
        return table.read(version).selectExpr(*columns)

    def get_version_changes(version: int) -> DataFrame:
        changes = compute_change_feed(
            read_snapshot(version - 1), read_snapshot(version), keys
        )
        return changes.selectExpr("*", f"{version}L AS commit_version")

    versions = range(max(from_version, 1), table.version() + 1)
    if not versions:
        return (
            read_snapshot(None)
            .limit(0)
            .selectExpr("*", "'' AS change_type", "0L AS commit_version")
        )
    return union_all(map(get_version_changes, versions))


def compute_freshness(tables: Mapping[str, DataFrame], now: datetime) -> DataFrame:
    """Compute freshness metrics for the given ``MONITORED_TABLES`` to help detect stalled jobs."""

    def compute_table_freshness(name: str) -> DataFrame:
        time_column, unit = MONITORED_TABLES[name]
        is_recent = f"{time_column} >= {literal(now - timedelta(minutes=5))}"
        rows_as_of_now = tables[name].filter(f"{time_column} <= {literal(now)}")
        return rows_as_of_now.agg(
            *named_aggregates(
                table_name=literal(name),
                row_count="count(*)",
                last_write=f"max({time_column})",
                age=elapsed_units(
                    f"max({time_column})", literal(now), _UNIT_SECONDS[unit]
                ),
                unit=literal(unit),
                rows_last_5_minutes=f"count_if({is_recent})",
            )
        )

    return union_all(map(compute_table_freshness, tables))


def compute_catalog_freshness(catalog: Catalog, now: datetime) -> DataFrame:
    """Run :func:`compute_freshness` on all monitored tables in the catalog."""
    return compute_freshness(
        {name: catalog[name].read() for name in MONITORED_TABLES}, now
    )
