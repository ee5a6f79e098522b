"""Detect logins from indicator addresses and trace possible lateral movement."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import named_aggregates
from watchfloor.operators.lookup import LookupTable, salted_join
from watchfloor.operators.networks import NetworkIndex
from watchfloor.operators.reach import find_reachable_nodes
from watchfloor.storage.scratch import materialize

MAX_LATERAL_HOPS = 10


def find_indicator_logins(timeline: DataFrame, indicators: NetworkIndex) -> DataFrame:
    """Summarize authentications and feeds per host and source IP that matches an indicator."""
    per_user = (
        timeline.filter("event_category = 'authentication' AND source_ip IS NOT NULL")
        .groupBy("hostname", "source_ip", "user_name", "action")
        .agg(*named_aggregates(events="count(*)", first_time="min(event_time)"))
    )
    # An address can match several indicators; deduplicate to avoid double-counting its events.
    matched = (
        indicators.join(per_user, "source_ip")
        .groupBy(*per_user.columns)
        .agg(
            *named_aggregates(
                feeds="sort_array(collect_set(feed_name))",
                score="max(confidence_score)",
            )
        )
    )
    return matched.groupBy("hostname", "source_ip").agg(
        *named_aggregates(
            event_count="sum(events)",
            logins="sum(if(action = 'login', events, 0))",
            failed_logins="sum(if(action = 'failed_login', events, 0))",
            first_login="min(first_time) FILTER (WHERE action = 'login')",
            login_users="sort_array(collect_set(user_name) FILTER (WHERE action = 'login'))",
            feeds="max(feeds)",
            confidence_score="max(score)",
        )
    )


def trace_lateral_movement(
    indicator_logins: DataFrame,
    timeline: DataFrame,
    addresses: DataFrame,
    max_hops: int = MAX_LATERAL_HOPS,
) -> DataFrame:
    """Find hosts reachable through a chain of logins that starts at an indicator address.

    A login counts as a hop only if it comes from a host's address at or after the time that host
    was reached. An earlier arrival never rules out a path, so tracking the earliest time per host
    and per address is sufficient and avoids enumerating paths.
    """
    entry_hosts = (
        indicator_logins.filter("first_login IS NOT NULL")
        .groupBy("hostname")
        .agg(*named_aggregates(arrival="min(first_login)"))
    )
    host_ips = LookupTable.of(addresses.selectExpr("hostname", "ip AS source_ip"))
    logins = timeline.filter(
        "event_category = 'authentication' AND action = 'login'"
    ).select("source_ip", "hostname", "event_time")
    login_edges = materialize(host_ips.join(logins, ["source_ip"], "left_semi"))

    def expand_frontier(frontier: LookupTable) -> DataFrame:
        frontier_ips = (
            frontier.join(host_ips.rows, ["hostname"])
            .groupBy("source_ip")
            .agg(*named_aggregates(usable_from="min(arrival)"))
        )
        return (
            salted_join(login_edges, frontier_ips, ["source_ip"])
            .filter("event_time >= usable_from")
            .selectExpr("hostname", "event_time AS arrival")
        )

    reachable_hosts = find_reachable_nodes(
        entry_hosts, expand_frontier, ["hostname"], max_hops
    )
    return reachable_hosts.withColumnRenamed("arrival", "reached_at")
