"""Investigation graph linking the trigger IP to the host, its users and their activity."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from watchfloor.functions.sql import (
    literal,
    named_aggregates,
    named,
    recode,
    struct_of,
    case_of,
)
from watchfloor.functions.text import null_if_empty
from watchfloor.investigation.cases import IS_TRIGGER_AUTH
from watchfloor.operators.rows import union_all
from watchfloor.storage.scratch import materialize

MIN_RELEVANCE = 30

_USER = "coalesce(user_name, 'unknown')"
_DETAIL = "coalesce(detail, '')"
_ADDRESS_NODE = "'ip:' || trigger_ip"
_HOST_NODE = "'host:' || hostname"
_USER_NODE = f"'user:' || {_USER}"
_EVENT_NODE = case_of(
    "event_category",
    {
        "process_execution": "'proc:' || event_id",
        "account_change": f"'acct:' || {_DETAIL}",
        "system_event": "'sys:' || event_id",
    },
)
_EVENT_LABEL = case_of(
    "event_category",
    {
        "process_execution": f"left({_DETAIL}, 40) || if(length(detail) > 40, '...', '')",
        "account_change": f"action || ': ' || {_DETAIL}",
        "system_event": f"coalesce({null_if_empty('left(detail, 30)')}, 'system')",
    },
)
_FIXED_NODE_SIZES = {"malicious_ip": 30, "host": 25}
# Size expressions, evaluated in the aggregation over each node's events.
_NODE_SIZES = {
    "user": "least(15 + count(*), 40)",
    "process": "least(greatest(max(relevance_score) DIV 5, 8), 20)",
    "account_change": "15",
    "system_event": "8",
}


class Graph(NamedTuple):
    nodes: DataFrame
    edges: DataFrame


def build_case_nodes(triggers: DataFrame, scored_events: DataFrame) -> DataFrame:
    """Build each investigation's nodes. Node relevance is the maximum score of its events."""

    def node_struct(node_id: str, node_type: str, label: str) -> str:
        return struct_of(node_id=node_id, node_type=node_type, label=label)

    event_type = "if(event_category = 'process_execution', 'process', event_category)"
    user_node = node_struct(_USER_NODE, "'user'", _USER)
    event_node = node_struct(_EVENT_NODE, event_type, _EVENT_LABEL)
    activity_nodes = (
        scored_events.selectExpr("*", f"inline(array({user_node}, {event_node}))")
        .filter("node_id IS NOT NULL")
        .groupBy("investigation_id", "node_id", "node_type")
        .agg(
            *named_aggregates(
                label="min_by(label, struct(event_time, event_id))",
                node_size=f"int({case_of('node_type', _NODE_SIZES)})",
                relevance="max(relevance_score)",
                in_chain="count(identity_chain_id) > 0",
            )
        )
    )
    ip_node = node_struct(_ADDRESS_NODE, "'malicious_ip'", "trigger_ip")
    host_node = node_struct(_HOST_NODE, "'host'", "hostname")
    trigger_nodes = triggers.selectExpr(
        "investigation_id", f"inline(array({ip_node}, {host_node}))"
    )
    fixed_columns = named(
        node_size=recode("node_type", _FIXED_NODE_SIZES), in_chain="false"
    )
    return union_all([activity_nodes, trigger_nodes.selectExpr("*", *fixed_columns)])


def build_case_edges(scored_events: DataFrame) -> DataFrame:
    """Build the directed edges for each event. Edges are not deduplicated across events."""

    def edge_struct(src_id: str, dst_id: str, label: str) -> str:
        return struct_of(dst_id=dst_id, src_id=src_id, label=label)

    access_edge = edge_struct(_ADDRESS_NODE, _HOST_NODE, "action")
    auth_edge = edge_struct(_HOST_NODE, _USER_NODE, "'authenticated'")
    activity_edge = edge_struct(
        _USER_NODE, _EVENT_NODE, "if(event_category = 'system_event', NULL, action)"
    )
    escalation_edge = edge_struct(_USER_NODE, _USER_NODE, "'escalated'")
    edges_expr = f"""CASE WHEN {IS_TRIGGER_AUTH} THEN array({access_edge}, {auth_edge})
                     WHEN event_category != 'authentication' THEN array({activity_edge})
                     WHEN action = 'escalation' THEN array({escalation_edge}) END"""
    return scored_events.selectExpr(
        "investigation_id", "event_id", f"inline({edges_expr})", "event_time"
    )


def build_relevant_graph(
    triggers: DataFrame, scored_events: DataFrame, min_relevance: int = MIN_RELEVANCE
) -> Graph:
    """Build the subgraph of relevant nodes, collapsing the rest into one node per investigation."""
    is_visible = f"""node_type IN ('malicious_ip', 'host', 'user')
                     OR in_chain OR relevance >= {literal(min_relevance)}"""
    nodes = materialize(
        build_case_nodes(triggers, scored_events).selectExpr(
            "*", *named(is_visible=is_visible)
        )
    )
    hidden_nodes = nodes.filter("NOT is_visible")

    # Only destinations need filtering: every source is an IP, host or user, so is always visible.
    edges = build_case_edges(scored_events).join(
        hidden_nodes.selectExpr("investigation_id", "node_id AS dst_id"),
        ["investigation_id", "dst_id"],
        "left_anti",
    )
    endpoints_expr = "explode(array_distinct(array(src_id, dst_id))) AS node_id"
    degrees = (
        edges.selectExpr("investigation_id", endpoints_expr)
        .groupBy("investigation_id", "node_id")
        .agg(*named_aggregates(degree="count(*)"))
    )
    visible_nodes = (
        nodes.filter("is_visible")
        .join(degrees, ["investigation_id", "node_id"], "left")
        .selectExpr(
            "investigation_id",
            "node_id",
            "node_type",
            "label",
            *named(edge_count="coalesce(degree, 0L)", hidden_count="0L"),
        )
    )
    cluster_nodes = hidden_nodes.groupBy("investigation_id").agg(
        *named_aggregates(
            node_id="'cluster:collapsed'",
            node_type="'cluster'",
            label="count(*) || ' events'",
            edge_count="0L",
            hidden_count="count(*)",
        )
    )
    return Graph(visible_nodes.unionByName(cluster_nodes), edges)
