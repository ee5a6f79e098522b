"""Alert triage: look up the context an analyst needs from a notification's alert ID."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, timestamp_micros

from watchfloor.catalog import Catalog
from watchfloor.detection.alerts import NETWORK_ALERT
from watchfloor.detection.dossiers import enrich_alerts
from watchfloor.detection.triage import CONTEXT_MARGIN, hourly_traffic
from watchfloor.functions.sql import named
from watchfloor.functions.values import add_duration


class AlertDetails(NamedTuple):
    """A network alert and its context. Empty ``indicators`` means the IOC is no longer listed."""

    summary: DataFrame
    alert: DataFrame
    indicators: DataFrame
    instance: DataFrame
    alerts_of_instance: DataFrame
    alerts_on_indicator: DataFrame
    hourly_traffic: DataFrame
    surrounding_flows: DataFrame


def get_enriched_alerts(catalog: Catalog, now: datetime) -> DataFrame:
    """Return the ``summary`` of :func:`get_alert_details` for every stored network alert."""
    alerts = catalog["alerts"].read_partitions([NETWORK_ALERT])
    lookup_dfs = (catalog[name].read() for name in ("indicators", "instance_inventory"))
    return enrich_alerts(alerts, *lookup_dfs, catalog.flows(), now)


def get_alert_details(catalog: Catalog, alert_id: str, now: datetime) -> AlertDetails:
    """Look up an alert and its context, pushing its values down as filters on the other tables.

    Raises:
        LookupError: No network alert has this ID.
    """
    alerts = catalog["alerts"].read_partitions([NETWORK_ALERT])
    is_target = col("alert_id") == alert_id
    alert = alerts.filter(is_target)
    other_alerts = alerts.filter(~is_target)
    bounds = named(
        opens=f"unix_micros({add_duration('first_seen_at', -CONTEXT_MARGIN)})",
        closes=f"unix_micros({add_duration('last_seen_at', CONTEXT_MARGIN)})",
    )
    row = alert.selectExpr(
        "account_id", "instance_uid", "observable_value", *bounds
    ).first()
    if row is None:
        raise LookupError(f"there is no network alert {alert_id}")

    same_instance = col("instance_uid") == row.instance_uid
    same_indicator = col("observable_value") == row.observable_value
    inventory = (
        catalog["instance_inventory"].read().filter(col("account_id") == row.account_id)
    )
    flows = catalog.flows().filter(same_instance)
    start, end = (timestamp_micros(lit(micros)) for micros in (row.opens, row.closes))
    surrounding_flows = flows.filter(col("event_time").between(start, end))
    indicators = (
        catalog["indicators"].read().filter(col("ioc_value") == row.observable_value)
    )
    instance = inventory.filter(col("instance_id") == row.instance_uid)
    related_alerts = alerts.filter(same_instance | same_indicator)
    return AlertDetails(
        summary=enrich_alerts(related_alerts, indicators, instance, flows, now).filter(
            is_target
        ),
        alert=alert,
        indicators=indicators,
        instance=instance,
        alerts_of_instance=other_alerts.filter(same_instance).orderBy(
            desc("last_seen_at")
        ),
        alerts_on_indicator=other_alerts.filter(same_indicator).orderBy(
            desc("last_seen_at")
        ),
        hourly_traffic=hourly_traffic(alert, flows),
        surrounding_flows=surrounding_flows.orderBy("event_time"),
    )
