"""Daily inventory job and on-demand instance history queries."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from watchfloor.catalog import Catalog
from watchfloor.functions.sql import between
from watchfloor.inventory import instances, reports
from watchfloor.inventory.timeline import (
    DEFAULT_ORIGINS,
    PROVIDER_DOMAIN,
    build_account_entries,
    collapse_service_polls,
    extract_compute_api_calls,
    build_instance_timeline,
    get_collapsed_polls,
    build_timeline_entries,
    filter_timeline,
)
from watchfloor.normalize import ocsf
from watchfloor.normalize.cloud_logs import AWS_AUDIT, AWS_CONFIG
from watchfloor.sources.landing import Source
from watchfloor.storage.table import Batch
from watchfloor.streaming.cloud_ingest import ingest_cloud_log, append_config_changes


class InventoryReport(NamedTuple):
    summary: DataFrame
    newest_changes: DataFrame


def run_inventory(sources: Iterable[Source], checkpoint: str, catalog: Catalog) -> None:
    """Ingest new configuration files, append to the change history and update the inventory.

    The inventory tracks the last history version it processed, so a rerun with no new files
    writes nothing.
    """
    ingest_cloud_log(AWS_CONFIG, sources, checkpoint, catalog[AWS_CONFIG.name])
    append_config_changes(checkpoint, catalog)
    history = catalog["config_changes"]
    if history.version() > catalog["instance_inventory"].last_batch(history.name):
        update_inventory(
            catalog, history.read(), Batch(history.name, history.version())
        )


def update_inventory(
    catalog: Catalog, changes: DataFrame, batch: Batch | None = None
) -> None:
    """Merge inventory rows built from ``changes`` into the table, creating it if needed."""
    updates = instances.build_instance_inventory(changes)
    catalog["instance_inventory"].rewrite(
        lambda existing: instances.merge_inventory(existing, updates), batch=batch
    )


def build_inventory_report(catalog: Catalog) -> InventoryReport:
    """Return the inventory summary and latest changes for operator review after the daily run."""
    changes = catalog["config_changes"].read()
    inventory = catalog["instance_inventory"].read()
    return InventoryReport(
        reports.inventory_summary(changes, inventory),
        reports.get_latest_changes(changes),
    )


@dataclass(frozen=True)
class InstanceHistory:
    """Views of the event history for a set of instances."""

    details: DataFrame
    of_accounts: DataFrame

    @cached_property
    def entries(self) -> DataFrame:
        return build_timeline_entries(self.details, self.of_accounts)

    def timeline(
        self, origins: Collection[str] = DEFAULT_ORIGINS, read_only: bool = False
    ) -> DataFrame:
        """Return numbered entries from ``origins``, including read-only calls if ``read_only``."""
        return filter_timeline(
            build_instance_timeline(self.entries), origins, read_only
        )

    def collapsed(self) -> DataFrame:
        """Return all entries, collapsing consecutive service polls into a single entry."""
        return collapse_service_polls(self.details, self.of_accounts)

    def polls(self) -> DataFrame:
        """Return the individual service polls that make up the collapsed entries."""
        return get_collapsed_polls(self.entries)


def get_instance_history(
    catalog: Catalog,
    instance_id: str | None = None,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
    domain: str = PROVIDER_DOMAIN,
) -> InstanceHistory:
    """Return the history of one or all instances in a time range. Missing tables read as empty."""
    details = reports.instance_details(
        catalog["instance_inventory"].read(), instance_id
    )
    audit_events = ocsf.AUDIT.flatten(catalog[AWS_AUDIT.name].read_days(start, end))
    calls = extract_compute_api_calls(
        audit_events.filter(between("event_time", start, end)), domain
    )
    changes = (
        catalog["config_changes"].read().filter(between("capture_time", start, end))
    )
    return InstanceHistory(details, build_account_entries(calls, changes))
