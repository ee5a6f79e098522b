"""Catalog of a deployment's tables, stored under a single root directory."""

from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchfloor.detection import alerts, notifications, traffic
from watchfloor.functions.sql import literal
from watchfloor.functions.values import utc_date
from watchfloor.intel import feeds, indicators
from watchfloor.inventory.instances import INVENTORY_SCHEMA
from watchfloor.investigation import cases, sessions, timeline
from watchfloor.normalize import hosts, ocsf, resources, silver
from watchfloor.normalize.cloud_logs import CLOUD_LOGS, FLOW_LOGS
from watchfloor.normalize.flows import unify_flows
from watchfloor.operators.rows import union_all
from watchfloor.sources.hosts import UNREADABLE_LINE_SCHEMA
from watchfloor.storage.table import Table


class TableSpec(NamedTuple):
    layer: str
    schema: str
    partition_by: str | None = None
    day: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None


def _event_day_partition(time_column: str) -> str:
    """Return the SQL expression for an event's date partition.

    It is NULL for dates far from the ingestion date, so bad timestamps create no extra partitions.
    """
    age_days = f"datediff({utc_date('ingested_at')}, {utc_date(time_column)})"
    return f"if({age_days} BETWEEN -1 AND 366, {utc_date(time_column)}, NULL)"


def _bronze_table_spec(storage_schema: ocsf.EventSchema | str) -> TableSpec:
    if isinstance(storage_schema, str):
        return TableSpec("bronze", storage_schema)
    return TableSpec("bronze", storage_schema.schema, day=_event_day_partition("time"))


# Bronze holds every ingested event, silver the normalized data, and gold the actionable results.
TABLES = {
    **{name: _bronze_table_spec(log.stored_as) for name, log in CLOUD_LOGS.items()},
    **{name: _bronze_table_spec(ocsf.HOST) for name in hosts.BRONZE_TABLES},
    "unreadable_host_lines": TableSpec("bronze", UNREADABLE_LINE_SCHEMA),
    "gcp_assets_evolving": TableSpec("bronze", resources.EVOLVING_SCHEMA),
    "raw_indicators": TableSpec("bronze", feeds.RAW_INDICATOR_SCHEMA),
    **{
        table.name: TableSpec(
            "silver", table.schema, day=_event_day_partition("event_time")
        )
        for table in silver.SILVER_TABLES
    },
    "known_hosts": TableSpec(
        "silver", timeline.KNOWN_HOST_SCHEMA, fold=timeline.add_up_hosts
    ),
    "unique_host_events": TableSpec("silver", silver.UNIQUE_EVENT_SCHEMA, "event_date"),
    "session_events": TableSpec("silver", sessions.SESSION_EVENT_SCHEMA, "event_date"),
    "config_changes": TableSpec("silver", resources.CONFIG_CHANGE_SCHEMA),
    "indicators": TableSpec("silver", indicators.NETWORK_INDICATOR_SCHEMA),
    "dns_indicators": TableSpec("silver", indicators.DNS_INDICATOR_SCHEMA),
    "hash_indicators": TableSpec("silver", indicators.HASH_INDICATOR_SCHEMA),
    "alerts": TableSpec(
        "gold", alerts.ALERT_TABLE_SCHEMA, "alert_type", fold=alerts.add_up_alerts
    ),
    "outbox": TableSpec("gold", notifications.OUTBOX_SCHEMA),
    "forwarding_log": TableSpec("gold", notifications.FORWARDING_LOG_SCHEMA),
    "flow_windows": TableSpec("gold", traffic.FLOW_WINDOW_SCHEMA, "event_date"),
    "live_flow_windows": TableSpec(
        "gold", traffic.LIVE_WINDOW_SCHEMA, fold=traffic.add_up_windows
    ),
    "instance_inventory": TableSpec("gold", INVENTORY_SCHEMA),
    "login_sessions": TableSpec(
        "gold", sessions.SESSION_SCHEMA, "event_date", fold=sessions.join_pieces
    ),
    "investigation_timeline": TableSpec(
        "gold", cases.STORED_TIMELINE_SCHEMA, day=cases.EVENT_DATE
    ),
}


class Catalog:
    """Provides access to ``TABLES`` by name; each table is stored at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            layer, *table_args = TABLES[name]
            self._tables[name] = Table(
                self.spark, f"{self.root}/{layer}/{name}", *table_args
            )
        return self._tables[name]

    def flows(
        self, start: datetime = datetime.min, end: datetime = datetime.max
    ) -> DataFrame:
        """Read flows from all clouds in a unified schema, pruning date partitions by time range."""
        return self._flows(lambda table: table.read_days(start, end), FLOW_LOGS)

    def flow_snapshot(self) -> tuple[DataFrame, dict[str, int]]:
        """Return a snapshot of all stored flows and the version read from each bronze table."""
        versions = {log.name: self[log.name].version() for log in FLOW_LOGS.values()}

        def read_snapshot(table: Table) -> DataFrame:
            version = versions[table.name]
            return table.read(version) if version >= 0 else table.read().limit(0)

        return self._flows(read_snapshot, FLOW_LOGS), versions

    def flow_stream(self, clouds: Iterable[str] = tuple(FLOW_LOGS)) -> DataFrame:
        """Stream stored flows for the given clouds, with ``_table`` and ``_version`` columns."""

        def read_stream(table: Table) -> DataFrame:
            return table.stream(with_version=True).withColumn("_table", lit(table.name))

        return self._flows(read_stream, clouds, "_table", "_version")

    def silver_rows(
        self, start: datetime = datetime.min, end: datetime = datetime.max
    ) -> DataFrame:
        """Union the four silver host tables, pruning date partitions as in :meth:`flows`.

        The ``silver_table`` column identifies each row's source table.
        """
        return self._silver(lambda table: table.read_days(start, end))

    def silver_stream(self) -> DataFrame:
        """Return the streaming equivalent of :meth:`silver_rows`."""
        return self._silver(Table.stream)

    def _flows(
        self,
        read_table: Callable[[Table], DataFrame],
        clouds: Iterable[str],
        *extra_columns: str,
    ) -> DataFrame:
        tables = (self[FLOW_LOGS[cloud].name] for cloud in clouds)
        return unify_flows(
            (
                ocsf.NETWORK.flatten(read_table(table), *extra_columns)
                for table in tables
            ),
            *extra_columns,
        )

    def _silver(self, read_table: Callable[[Table], DataFrame]) -> DataFrame:
        return union_all(
            read_table(self[table.name]).selectExpr(
                f"{literal(table.name)} AS silver_table", "*"
            )
            for table in silver.SILVER_TABLES
        )
