"""Network flow analytics that do not depend on threat indicators."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from watchfloor.functions.sql import literal, named_aggregates, named
from watchfloor.functions.values import add_duration, utc_date

FLOW_WINDOW = timedelta(minutes=10)
FLOW_WINDOW_KEY = ("window_start", "provider", "account_id", "action")
FLOW_WINDOW_TOTALS = ("flow_count", "bytes", "packets", "late_count")
FLOW_WINDOW_SCHEMA = """
    window_start timestamp, provider string, account_id string, action string, flow_count bigint,
    bytes bigint, packets bigint, late_count bigint, event_date date"""
LIVE_WINDOW_SCHEMA = """
    window_start timestamp, provider string, account_id string, action string, arrived_count bigint,
    flow_count bigint, ignored_count bigint, bytes bigint, packets bigint"""

# An HLL sketch with 2^15 registers has a 0.6% standard error, so a 5% error is over eight sigma.
_SKETCH_BITS = 15


def compute_beacon_regularity(
    flows: DataFrame, max_variation: float = 0.1, min_contacts: int = 6
) -> DataFrame:
    """Measure how evenly spaced outbound contacts are per instance, destination IP and port.

    Malware beacons on a timer, so its intervals barely vary. ``gap_variation`` is their coefficient
    of variation (stddev / mean), computed from integer sums so that equal intervals give exactly 0.
    Each series is pre-aggregated by day, which bounds a group to 86,400 distinct seconds.
    """
    series_key = ["instance_uid", "dst_ip", "dst_port"]
    contacts = (
        flows.filter("flow_direction = 'egress'")
        .selectExpr(*series_key, "unix_seconds(event_time) AS second")
        .dropna()
    )
    sum_squared_gaps = """aggregate(
        transform(slice(seconds, 2, size(seconds)), (later, position) -> later - seconds[position]),
        0L, (total, gap) -> total + gap * gap)"""
    daily_stats = (
        contacts.groupBy(*series_key, expr("second DIV 86400 AS day"))
        .agg(*named_aggregates(seconds="sort_array(collect_set(second))"))
        .selectExpr(
            *series_key,
            *named(
                contacts="size(seconds)",
                opens="array_min(seconds)",
                closes="array_max(seconds)",
                squares=sum_squared_gaps,
            ),
        )
    )
    cross_day_gap = f"opens - lag(closes) OVER (PARTITION BY {', '.join(series_key)} ORDER BY opens)"
    totals = (
        daily_stats.selectExpr(
            "*", f"cast(coalesce({cross_day_gap}, 0) AS decimal(12, 0)) AS overnight"
        )
        .groupBy(*series_key)
        .agg(
            *named_aggregates(
                contact_count="sum(contacts)",
                first_time="timestamp_seconds(min(opens))",
                last_time="timestamp_seconds(max(closes))",
                span="cast(max(closes) - min(opens) AS decimal(12, 0))",
                squares="sum(squares + overnight * overnight)",
            )
        )
        .filter(f"contact_count >= {literal(max(min_contacts, 2))}")
    )
    return totals.selectExpr(
        "* EXCEPT (span, squares)",
        *named(
            mean_gap="double(span) / (contact_count - 1)",
            gap_variation="sqrt((contact_count - 1) * squares - span * span) / double(span)",
            is_regular=f"gap_variation <= {literal(max_variation)}",
        ),
    )


def estimate_denied_endpoints(flows: DataFrame) -> DataFrame:
    """Estimate distinct endpoints of blocked flows per provider and port, daily and for 'all' days.

    Scans produce high-cardinality addresses on a few ports. HyperLogLog sketches keep each group's
    state bounded, and daily sketches merge into the total without a second pass over the flows.
    """

    def build_sketch(ip_column: str) -> str:
        return f"hll_sketch_agg(if({ip_column} IS NULL, NULL, xxhash64({ip_column})), {_SKETCH_BITS})"

    return (
        flows.filter(
            "action != 'Allowed' AND event_time IS NOT NULL AND dst_port IS NOT NULL"
        )
        .groupBy("provider", "dst_port", expr(f"{utc_date('event_time')} AS day"))
        .agg(
            *named_aggregates(
                flow_count="count(*)",
                sources=build_sketch("src_ip"),
                targets=build_sketch("dst_ip"),
            )
        )
        .selectExpr("*", "explode(array(string(day), 'all')) AS period")
        .groupBy("provider", "dst_port", "period")
        .agg(
            *named_aggregates(
                flow_count="sum(flow_count)",
                approx_src_ips="hll_sketch_estimate(hll_union_agg(sources))",
                approx_dst_ips="hll_sketch_estimate(hll_union_agg(targets))",
            )
        )
    )


def aggregate_flow_windows(
    flows: DataFrame, duration: timedelta = FLOW_WINDOW, **extra_aggregates: str
) -> DataFrame:
    """Compute flow totals and ``extra_aggregates`` per event-time window, account and action.

    A flow is late if it landed more than one window ``duration`` after its window ended.
    """
    window = F.window("event_time", f"{duration // timedelta(seconds=1)} seconds")
    return (
        flows.select("*", window.alias("window"))
        .groupBy("window", "provider", "account_id", "action")
        .agg(
            *named_aggregates(
                flow_count="count(*)",
                bytes="sum(bytes)",
                packets="sum(packets)",
                late_count=f"count_if(landed_at > {add_duration('window.end', duration)})",
                **extra_aggregates,
            )
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def add_up_windows(parts: DataFrame) -> DataFrame:
    """Sum per-batch partial aggregates into one ``LIVE_WINDOW_SCHEMA`` row per window key."""
    metric_columns = (
        "arrived_count",
        "flow_count",
        "ignored_count",
        "bytes",
        "packets",
    )
    sums = named_aggregates(**{name: f"sum({name})" for name in metric_columns})
    return parts.groupBy(*FLOW_WINDOW_KEY).agg(*sums)
