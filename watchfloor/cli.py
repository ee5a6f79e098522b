"""Command-line interface: ``python -m watchfloor --catalog <root> <command> ...``.

Each command is a function below. Its positional parameters are the command's arguments, its
keyword-only parameters are options, and its docstring is the help text.
"""

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from watchfloor.catalog import Catalog
from watchfloor.detection import notifications, reports
from watchfloor.detection.matching import LOOKBACK_DAYS
from watchfloor.intel import health as intel_health
from watchfloor.inventory.timeline import DEFAULT_ORIGINS
from watchfloor.investigation.cases import WINDOW_HOURS
from watchfloor.investigation.views import View
from watchfloor.jobs import (
    alerts,
    forwarding,
    intel,
    inventory,
    investigation,
    maintenance,
    triage,
)
from watchfloor.normalize.cloud_logs import CLOUD_LOGS
from watchfloor.session import session_builder
from watchfloor.sources.feeds import ACTION_SCHEMA
from watchfloor.sources.landing import LandingTable, Source
from watchfloor.streaming import cloud_ingest, evolving, host_ingest, live, rollups


@dataclass(frozen=True)
class Deployment:
    """Execution context passed to every command."""

    catalog: Catalog
    checkpoint: str
    now: datetime


COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def ingest(on: Deployment, log: str, *sources: Source):
    """Ingest new files for a cloud log, such as aws_audit or gcp_findings, into its bronze table."""
    return cloud_ingest.ingest_cloud_log(
        CLOUD_LOGS[log], sources, on.checkpoint, on.catalog[log]
    )


@command
def ingest_evolving_assets(on: Deployment, *sources: Source):
    """Ingest new GCP asset exports with schema evolution, adding a column for each new field."""
    table = on.catalog["gcp_assets_evolving"]
    return evolving.ingest_with_schema_evolution(
        CLOUD_LOGS["gcp_assets"].format, sources, on.checkpoint, table
    )


@command
def host_telemetry(on: Deployment, source: Source, s3: str, adls: str, gcs: str):
    """Run ship-hosts, then ingest-hosts on its three output directories, then refine-hosts."""
    output_dirs = {"s3": s3, "adls": adls, "gcs": gcs}
    return host_ingest.run_host_telemetry(
        source, on.checkpoint, on.catalog, output_dirs
    )


@command
def ship_hosts(on: Deployment, source: Source, s3: str, adls: str, gcs: str):
    """Clean and mask new agent events, and write each to its cloud's output directory."""
    output_dirs = {"s3": s3, "adls": adls, "gcs": gcs}
    return host_ingest.ship_host_events(source, on.checkpoint, on.catalog, output_dirs)


@command
def ingest_hosts(on: Deployment, *workloads: Source):
    """Append newly shipped host events to the bronze host tables."""
    return host_ingest.ingest_host_events(workloads, on.checkpoint, on.catalog)


@command
def refine_hosts(on: Deployment):
    """Append new bronze host events to the four silver tables, and update known_hosts."""
    write_result = host_ingest.refine_host_events(on.checkpoint, on.catalog)
    host_ingest.list_known_hosts(on.checkpoint, on.catalog)
    return write_result


@command
def roll_up(on: Deployment):
    """Incrementally update flow windows, deduplicated host events and login sessions."""
    rollups.roll_up_flow_windows(on.catalog.flow_stream(), on.checkpoint, on.catalog)
    rollups.deduplicate_host_events(
        on.catalog.silver_stream(), on.checkpoint, on.catalog
    )
    rollups.maintain_login_sessions(
        on.catalog.silver_stream(), on.checkpoint, on.catalog
    )


@command
def live_windows(on: Deployment, *, lateness_minutes: int = 10):
    """Aggregate new flows into ten-minute windows, and count late arrivals to finalized windows."""
    allowed_lateness = timedelta(minutes=lateness_minutes)
    live.update_live_windows(
        on.catalog.flow_stream(), on.checkpoint, on.catalog, allowed_lateness
    )


@command
def threat_intel(on: Deployment, *feeds: str):
    """Ingest feeds given as NAME=SOURCE, refresh the indicators and purge old raw records."""
    sources = {
        name: _source(path) for name, _, path in (feed.partition("=") for feed in feeds)
    }
    result = intel.run_threat_intel(sources, on.catalog, on.now)
    intel.purge_raw_indicators(on.catalog, on.now)
    return result


@command
def detect(
    on: Deployment, cloud: str, *sources: Source, lookback_days: int = LOOKBACK_DAYS
):
    """Ingest new flow logs from aws, azure or gcp, correlate them and forward new alerts."""
    return alerts.run_flow_detection(
        cloud, sources, on.checkpoint, on.catalog, on.now, lookback_days
    )


@command
def backfill(on: Deployment, *flows: str, lookback_days: int = 2 * LOOKBACK_DAYS):
    """Ingest the flows given as CLOUD=SOURCE, recompute the alerts and forward the new ones."""
    sources = defaultdict(list)
    for cloud, _, path in (flow_spec.partition("=") for flow_spec in flows):
        sources[cloud].append(_source(path))
    return alerts.backfill_alerts(
        sources, on.checkpoint, on.catalog, on.now, lookback_days
    )


@command
def recompute_alerts(on: Deployment, *, lookback_days: int = LOOKBACK_DAYS):
    """Overwrite all network alerts with alerts recomputed from flows in the lookback window."""
    return alerts.recompute_alerts(on.catalog, on.now, lookback_days)


@command
def forward(on: Deployment, *, rescan: bool = False):
    """Write new and pending alerts to the outbox."""
    return forwarding.forward_alerts(on.catalog, on.now, rescan=rescan)


@command
def replay_gap(on: Deployment, start: datetime, end: datetime):
    """Resend alerts that were logged as delivered between START and END."""
    return forwarding.replay_gap(on.catalog, start, end, on.now)


@command
def expire_alerts(on: Deployment, *, dry_run: bool = False):
    """Mark active alerts as Expired if their indicator no longer exists."""
    return alerts.expire_alerts(on.catalog, dry_run)


@command
def apply_actions(on: Deployment, actions: str):
    """Apply analyst actions from a Parquet table to the alerts."""
    actions_df = LandingTable(actions).read(on.catalog.spark, ACTION_SCHEMA)
    alerts.apply_analyst_actions(on.catalog, actions_df)


@command
def close_alert(on: Deployment, alert_id: str, status: str):
    """Set the given alert's status to Resolved or Suppressed."""
    alerts.close_alert(on.catalog, alert_id, status, on.now)


@command
def update_inventory(on: Deployment, *sources: Source):
    """Ingest new configuration files, and update the change history and the inventory."""
    inventory.run_inventory(sources, on.checkpoint, on.catalog)
    return inventory.build_inventory_report(on.catalog)._asdict()


@command
def compact(on: Deployment, table: str, time_column: str, *cluster_by: str):
    """Compact a table's new rows into fewer files, sorted by date and the given columns."""
    return maintenance.compact(on.catalog[table], time_column, cluster_by)


@command
def health(on: Deployment):
    """Report on table freshness, feeds, indicators, alerts and forwarding."""
    alerts_df = on.catalog["alerts"].read()
    indicators_df = on.catalog["indicators"].read()
    deliveries_df = forwarding.delivery_report(on.catalog)
    return {
        "freshness": maintenance.compute_catalog_freshness(on.catalog, on.now),
        "feeds": intel_health.feed_health(on.catalog["raw_indicators"].read(), on.now),
        "indicators": intel_health.indicator_inventory(indicators_df, on.now),
        "expiry": intel_health.expiry_outlook(indicators_df, on.now),
        "active_alerts": reports.active_volume(alerts_df, on.now),
        "top_indicators": reports.top_indicators(alerts_df),
        "forwarding": notifications.forwarding_health(deliveries_df, on.now),
    }


@command
def triage_alert(on: Deployment, alert_id: str):
    """Look up an alert with its indicator, instance, related alerts and traffic."""
    return triage.get_alert_details(on.catalog, alert_id, on.now)._asdict()


@command
def triage_all(on: Deployment):
    """Return one enriched summary row per network alert."""
    return {"dossiers": triage.get_enriched_alerts(on.catalog, on.now)}


@command
def investigate_alerts(on: Deployment, *, hours: int = WINDOW_HOURS):
    """Run detection, and store scored timelines for logins from IP addresses with alerts."""
    return {
        "scored": investigation.investigate_alerts(
            on.checkpoint, on.catalog, on.now, hours
        )
    }


@command
def store_timeline(
    on: Deployment, address: str, *, host: str = "", hours: int = WINDOW_HOURS
):
    """Score events around logins from an IP address, and merge them into the timeline table."""
    return {
        "stored": investigation.materialize_timeline(
            on.catalog, address, on.now, host, hours
        )
    }


@command
def address_graph(
    on: Deployment, address: str, *, host: str = "", hours: int = WINDOW_HOURS
):
    """Build graph nodes and edges for relevant activity around logins from an IP address."""
    return investigation.build_address_graph(
        on.catalog, address, on.now, host, hours
    )._asdict()


@command
def investigate_hosts(
    on: Deployment,
    pattern: str,
    start: datetime,
    end: datetime,
    *,
    hide: tuple = (),
    show: tuple = (),
    hide_users: tuple = (),
    inventory_only: bool = False,
):
    """Build the timeline, statistics, graph and command index for hosts matching a pattern.

    Use --hide and --show to filter categories; system_event is hidden by default. Hosts missing
    from the inventory get an IP address inferred from flows, unless --inventory-only is set.
    """
    host_investigation = investigation.investigate_hosts(
        on.catalog, pattern, start, end, not inventory_only
    )
    view = View(sorted({*View().hidden_categories, *hide}.difference(show)), hide_users)
    return {
        "timeline": host_investigation.timeline(view),
        "statistics": host_investigation.statistics(),
        "nodes": host_investigation.graph_nodes(view),
        "edges": host_investigation.graph_edges(view),
        "commands": host_investigation.command_index(),
    }


@command
def instance_history(
    on: Deployment,
    instance_id: str,
    start: datetime,
    end: datetime,
    *,
    origins: tuple = DEFAULT_ORIGINS,
    read_only: bool = False,
):
    """List an instance's API calls and changes, filtered by origin and in full with polls collapsed."""
    history = inventory.get_instance_history(on.catalog, instance_id, start, end)
    return {
        "instance": history.details,
        "timeline": history.timeline(origins, read_only),
        "collapsed": history.collapsed(),
        "polls": history.polls(),
    }


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    function = COMMANDS[args.command]
    spark = session_builder(f"watchfloor {args.command}").getOrCreate()
    checkpoint = args.checkpoint or f"{args.catalog}/checkpoints"

    bound_args = inspect.signature(function).bind_partial(
        Deployment(Catalog(spark, args.catalog), checkpoint, args.now)
    )
    bound_args.arguments.update(
        {
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_command_parameters(function)
        }
    )
    _output_result(function(*bound_args.args, **bound_args.kwargs), args.output)


def _output_result(result: object, output_dir: str | None) -> None:
    """Print a job's result. Write DataFrames under ``output_dir`` if set, otherwise preview them."""
    if not isinstance(result, Mapping):
        print("done" if result is None else result)
        return
    for name, df in result.items():
        if output_dir:
            df.write.parquet(f"{output_dir}/{name}")
        else:
            print(name)
            df.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "watchfloor", description="Security telemetry jobs on Spark."
    )
    parser.add_argument(
        "--catalog", required=True, help="the root folder of the tables"
    )
    parser.add_argument(
        "--checkpoint", help="stream progress (default: CATALOG/checkpoints)"
    )
    parser.add_argument(
        "--now", type=_time, default=datetime.now(UTC), help="the clock, ISO 8601"
    )
    parser.add_argument(
        "--output", help="a new folder for the tables that a command returns"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in _get_command_parameters(function):
            _add_parameter(subparser, parameter)
    return parser


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = {datetime: _time, Source: _source}.get(
        parameter.annotation, parameter.annotation
    )
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is parameter.VAR_POSITIONAL:
        parser.add_argument(
            parameter.name, type=arg_type, nargs="+" if arg_type is _source else "*"
        )
    elif parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif arg_type is tuple:
        parser.add_argument(option, nargs="+", default=parameter.default)
    else:
        parser.add_argument(option, type=arg_type, default=parameter.default)


def _source(path: str) -> Source:
    return LandingTable(path) if path.rstrip("/").endswith(".parquet") else path


def _time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
