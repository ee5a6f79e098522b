"""Exactly-once forwarding of new alerts to an outbox table that a publisher can stream from."""

import logging
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from watchfloor.catalog import Catalog
from watchfloor.detection.notifications import (
    accept_all,
    build_alert_messages,
    get_delivery_states,
)
from watchfloor.functions.sql import between, literal, named
from watchfloor.operators.lookup import LookupTable
from watchfloor.storage.table import Batch, ConcurrentWriteError

logger = logging.getLogger(__name__)

# Stream ID under which the outbox and log record each forwarding run as a numbered batch.
_RUNS_KEY = "forwarding runs"
# Key of the outbox's high-water mark: the last alerts table version processed.
_ALERT_VERSION_KEY = "alert version"

# Adds a ``message_id`` to each message. Null means the message was rejected and stays pending.
Receiver = Callable[[DataFrame], DataFrame]


class ForwardingError(RuntimeError):
    """Raised when the receiver rejects every message in a run. The messages stay pending."""


class ForwardingResult(NamedTuple):
    delivered: int = 0
    refused: int = 0


def forward_alerts(
    catalog: Catalog,
    now: datetime,
    receiver: Receiver = accept_all,
    rescan: bool = False,
) -> ForwardingResult:
    """Make one delivery attempt for each alert that is pending or new since the last run.

    The outbox write counts as delivery. The log is synced from the outbox afterwards and again
    before the next run, so a crash between the two writes causes no duplicate deliveries. Rejected
    attempts are quarantined.

    Args:
        rescan: Scan the full alerts table, as on the first run.

    Raises:
        ForwardingError: Every delivery attempt failed.
    """
    outbox = catalog["outbox"]
    current_version = catalog["alerts"].version()
    catalog["forwarding_log"].create()
    batch = Batch(_RUNS_KEY, _sync_forwarding_log(catalog) + 1)
    if current_version < 1:
        return ForwardingResult()
    processed_version = outbox.marks().get(_ALERT_VERSION_KEY, -1)
    # A high-water mark ahead of the current version means the alerts table was rebuilt.
    since_version = (
        -1 if rescan or processed_version > current_version else processed_version
    )
    ids_to_forward, stored_alerts = _get_alerts_to_forward(
        catalog, since_version, current_version, batch.number - 1
    )
    if ids_to_forward.is_empty:
        if processed_version != current_version:
            outbox.set_marks({_ALERT_VERSION_KEY: current_version})
        return ForwardingResult()

    alerts = ids_to_forward.among(stored_alerts, ["alert_id"])
    audit_columns = named(
        run_number=literal(batch.number),
        source_version=literal(current_version),
        forwarded_at=literal(now),
    )
    messages = build_alert_messages(alerts).selectExpr("*", *audit_columns)
    # If two jobs forward concurrently, only one commits to the outbox; the other retries.
    result = ForwardingResult()
    with suppress(ConcurrentWriteError):
        attempts = receiver(messages)
        result = ForwardingResult(
            *outbox.append(
                attempts,
                batch,
                "message_id IS NULL",
                {_ALERT_VERSION_KEY: current_version},
            )
        )
    if not any(result):
        return forward_alerts(catalog, now, receiver, rescan)
    _sync_forwarding_log(catalog)

    if result.refused and not result.delivered:
        raise ForwardingError(f"all {result.refused} messages were refused")
    if result.refused:
        logger.warning(
            "%d messages were refused and will be tried again", result.refused
        )
    return result


def replay_gap(
    catalog: Catalog,
    start: datetime,
    end: datetime,
    now: datetime,
    receiver: Receiver = accept_all,
) -> ForwardingResult:
    """Delete the log entries for lost deliveries from ``start`` to ``end`` and resend the alerts.

    If the job stops between the two steps, the next scheduled run resends them.
    """
    _sync_forwarding_log(catalog)
    catalog["outbox"].set_marks({_ALERT_VERSION_KEY: -1})
    in_gap = between("forwarded_at", start, end)
    catalog["forwarding_log"].rewrite(lambda df: df.filter(f"{in_gap} IS NOT TRUE"))
    return forward_alerts(catalog, now, receiver, rescan=True)


def delivery_report(catalog: Catalog) -> DataFrame:
    """Return the delivery state of every alert, based on the stored tables."""
    outbox = catalog["outbox"]
    attempts = outbox.read().unionByName(outbox.read_set_aside())
    return get_delivery_states(
        catalog["alerts"].read(), catalog["forwarding_log"].read(), attempts
    )


def _get_alerts_to_forward(
    catalog: Catalog, since_version: int, current_version: int, last_run: int
) -> tuple[LookupTable, DataFrame]:
    """Return the alert IDs to forward and the part of the alerts table containing all their rows.

    The IDs cover undelivered alerts written after ``since_version``, plus pending alerts. Each run
    attempts every eligible alert, so the pending ones are those rejected in the last run. Any other
    alert with older rows was already delivered, so older files are read only for pending alerts.
    """
    alerts_table = catalog["alerts"]
    join_keys = ["alert_id"]
    rejected_ids = (
        catalog["outbox"]
        .read_set_aside()
        .filter(f"run_number = {last_run}")
        .select(*join_keys)
    )
    stored_alerts = alerts_table.read_written(since_version, current_version)
    candidate_ids = stored_alerts.select(*join_keys)
    if not rejected_ids.isEmpty():
        stored_alerts = alerts_table.read(current_version)
        candidate_ids = candidate_ids.union(
            LookupTable.of(rejected_ids).among(
                stored_alerts.select(*join_keys), join_keys
            )
        )
    candidate_lookup = LookupTable.of(candidate_ids)
    if candidate_lookup.is_empty or catalog["forwarding_log"].version() < 1:
        return candidate_lookup, stored_alerts
    delivered_ids = candidate_lookup.among(
        catalog["forwarding_log"].read().select(*join_keys), join_keys
    )
    return (
        LookupTable.of(
            candidate_lookup.rows.join(delivered_ids, join_keys, "left_anti")
        ),
        stored_alerts,
    )


def _sync_forwarding_log(catalog: Catalog) -> int:
    """Append any unlogged outbox runs to the forwarding log and return the last run number."""
    outbox = catalog["outbox"]
    log = catalog["forwarding_log"]
    while True:
        expected_marks = log.marks()
        last_run, last_logged_run = (
            max(table.last_batch(_RUNS_KEY), 0) for table in (outbox, log)
        )
        if last_run <= last_logged_run:
            return last_run
        unlogged_messages = outbox.read().filter(
            between("run_number", last_logged_run + 1, last_run)
        )
        # If another job writes to the log concurrently, the next iteration picks up what remains.
        with suppress(ConcurrentWriteError):
            log.append(
                unlogged_messages,
                Batch(_RUNS_KEY, last_run),
                marks={_RUNS_KEY: last_run},
                assuming=expected_marks,
            )
