"""Normalize AWS, Azure and GCP network flow logs to flat ``ocsf.NETWORK`` events."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from watchfloor.functions.sql import literal, map_of, named, is_in, recode, case_of
from watchfloor.functions.text import path_segment
from watchfloor.functions.values import (
    parse_epoch_seconds,
    parse_iso_timestamp,
    parse_epoch_seconds_or_millis,
    parse_integer,
)
from watchfloor.normalize import ocsf
from watchfloor.operators.rows import with_columns_evaluated_once, union_all
from watchfloor.sources.logs import PROVENANCE_COLUMNS

# The fields of an AWS flow log line and of an Azure flow tuple, by position.
AWS_FIELDS = (
    "version",
    "account_id",
    "interface_id",
    "srcaddr",
    "dstaddr",
    "srcport",
    "dstport",
    "protocol",
    "packets",
    "bytes",
    "start",
    "end",
    "action",
    "log_status",
    "vpc_id",
    "subnet_id",
    "instance_id",
    "tcp_flags",
    "type",
    "pkt_srcaddr",
    "pkt_dstaddr",
    "region",
    "az_id",
    "sublocation_type",
    "sublocation_id",
    "pkt_src_aws_service",
    "pkt_dst_aws_service",
    "flow_direction",
)
AZURE_FIELDS = (
    "epoch",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "protocol",
    "direction",
    "flow_state",
    "encryption",
    "packets_s2d",
    "bytes_s2d",
    "packets_d2s",
    "bytes_d2s",
)

# Fields with no corresponding OCSF attribute.
_AWS_UNMAPPED = (
    "version",
    "pkt_srcaddr",
    "pkt_dstaddr",
    "az_id",
    "sublocation_type",
    "sublocation_id",
    "pkt_src_aws_service",
    "pkt_dst_aws_service",
)
_AZURE_UNMAPPED = (
    "flow_state",
    "encryption",
    "packets_s2d",
    "bytes_s2d",
    "packets_d2s",
    "bytes_d2s",
)

_AWS_ACTIONS = {"ACCEPT": "Allowed", "REJECT": "Denied"}
_DIRECTION_NAMES = {ocsf.INBOUND: "ingress", ocsf.OUTBOUND: "egress"}
_IP_VERSIONS = {"IPv4": "'4'", "IPv6": "'6'"}

UNIFIED_COLUMNS = (
    "provider",
    "source_id",
    "seq",
    "landed_at",
    "event_time",
    "account_id",
    "region",
    "instance_uid",
    "vpc_uid",
    "src_ip",
    "src_port",
    "dst_ip",
    "dst_port",
    "protocol_num",
    "flow_direction",
    "action",
    "packets",
    "bytes",
)

_TRAFFIC_EVENT_COLUMNS = named(
    class_uid=literal(ocsf.NETWORK_ACTIVITY),
    activity_id=literal(ocsf.TRAFFIC),
    severity_id=literal(ocsf.INFORMATIONAL),
)
# Only AWS reports a flow's instance ID and capture status.
_NON_AWS_DEFAULTS = named(
    instance_uid="string(NULL)",
    vpc_uid="string(NULL)",
    status_id=literal(ocsf.SUCCESS),
    status="'Success'",
)


class _FieldAccessor(NamedTuple):
    """Access elements of the ``fields`` array column by name. Out-of-bounds fields are null."""

    names: tuple[str, ...]
    missing: tuple[str, ...]

    def raw(self, name: str) -> str:
        return f"get(fields, {self.names.index(name)})"

    def text(self, name: str) -> str:
        """Return an expression for the field that maps missing-value placeholders to null."""
        return f"if({is_in(self.raw(name), self.missing)}, NULL, {self.raw(name)})"

    def number(self, name: str, data_type: str = "int") -> str:
        return parse_integer(self.raw(name), data_type)

    def present(self, names: tuple[str, ...]) -> str:
        """Return a map expression of the given fields, excluding missing values."""
        map_expr = map_of(**{name: self.raw(name) for name in names})
        return f"map_filter({map_expr}, (name, value) -> NOT {is_in('value', self.missing)})"


def aws_flow_events(lines: DataFrame) -> DataFrame:
    """Return one event per non-empty, non-header line, keeping no-data records as failures."""
    field = _FieldAccessor(AWS_FIELDS, missing=("", "-"))
    flows = lines.filter("text != '' AND substring_index(text, ' ', 1) != 'version'")
    parsed_df = with_columns_evaluated_once(
        flows, fields="split(text, ' ')"
    ).selectExpr(
        "*",
        *named(
            began=field.number("start", "bigint"), ended=field.number("end", "bigint")
        ),
    )
    return parsed_df.selectExpr(
        *PROVENANCE_COLUMNS,
        *_TRAFFIC_EVENT_COLUMNS,
        *named(
            provider="'AWS'",
            product="'VPC Flow Logs'",
            seq="1",
            account_id=field.text("account_id"),
            region=field.text("region"),
            event_time=parse_epoch_seconds("ended"),
            start_time=parse_epoch_seconds("began"),
            end_time=parse_epoch_seconds("ended"),
            src_ip=field.text("srcaddr"),
            src_port=field.number("srcport"),
            dst_ip=field.text("dstaddr"),
            dst_port=field.number("dstport"),
            instance_uid=field.text("instance_id"),
            interface_uid=field.text("interface_id"),
            vpc_uid=field.text("vpc_id"),
            subnet_uid=field.text("subnet_id"),
            protocol_num=field.number("protocol"),
            protocol_ver=case_of(field.raw("type"), _IP_VERSIONS, field.text("type")),
            tcp_flags=field.number("tcp_flags"),
            direction_id=_parse_direction(
                field.raw("flow_direction"), "ingress", "egress"
            ),
            action=recode(field.raw("action"), _AWS_ACTIONS, "Unknown"),
            status=field.text("log_status"),
            status_id=recode(
                field.raw("log_status"), {"OK": ocsf.SUCCESS}, ocsf.FAILURE
            ),
            packets=field.number("packets", "bigint"),
            bytes=field.number("bytes", "bigint"),
            unmapped=field.present(_AWS_UNMAPPED),
            raw_data="text",
        ),
    )


def azure_flow_events(files: DataFrame) -> DataFrame:
    """Return one event per flow tuple, numbered within its file.

    Packet and byte counts are summed over both directions.
    """
    field = _FieldAccessor(AZURE_FIELDS, missing=("",))

    def sum_both_directions(counter: str) -> str:
        src_to_dst, dst_to_src = (
            _parse_counter(field.raw(f"{counter}_{direction}"))
            for direction in ("s2d", "d2s")
        )
        return f"try_add({src_to_dst}, {dst_to_src})"

    parent_fields = map_of(
        rule="rule", acl_id="acl_id", target_resource_id="target_resource_id"
    )
    parsed_df = with_columns_evaluated_once(
        _explode_azure_tuples(files), fields="split(tuple, ',')"
    )
    return parsed_df.selectExpr(
        "*", *named(epoch=field.number("epoch", "bigint"))
    ).selectExpr(
        *PROVENANCE_COLUMNS,
        *_TRAFFIC_EVENT_COLUMNS,
        *_NON_AWS_DEFAULTS,
        "seq",
        "mac",
        *named(
            provider="'Azure'",
            product="'VNet Flow Logs'",
            account_id=f"coalesce({path_segment('target_resource_id', 3)}, 'unknown')",
            region="'unknown'",
            event_time=f"coalesce({parse_epoch_seconds_or_millis('epoch')}, {parse_iso_timestamp('record_time')})",
            src_ip=field.text("src_ip"),
            src_port=field.number("src_port"),
            dst_ip=field.text("dst_ip"),
            dst_port=field.number("dst_port"),
            protocol_num=field.number("protocol"),
            direction_id=_parse_direction(
                field.raw("direction"), inbound="I", outbound="O"
            ),
            action=recode(field.raw("flow_state"), {"D": "Denied"}, "Allowed"),
            packets=sum_both_directions("packets"),
            bytes=sum_both_directions("bytes"),
            unmapped=f"map_concat({parent_fields}, {field.present(_AZURE_UNMAPPED)})",
            raw_data="coalesce(tuple, unreadable_text)",
        ),
    )


def gcp_flow_events(entries: DataFrame) -> DataFrame:
    """Return one event per log entry. GCP only logs traffic allowed by its firewall."""
    payload_col = "record.jsonPayload"
    labels_col = "record.resource.labels"
    return entries.filter("record IS NOT NULL OR NOT is_readable").selectExpr(
        *PROVENANCE_COLUMNS,
        *_TRAFFIC_EVENT_COLUMNS,
        *_NON_AWS_DEFAULTS,
        *named(
            provider="'GCP'",
            product="'VPC Flow Logs'",
            seq="1",
            log_name="record.logName",
            account_id=f"coalesce({labels_col}.project_id, 'unknown')",
            region=f"coalesce({labels_col}.location, 'unknown')",
            event_uid="record.insertId",
            event_time=parse_iso_timestamp(
                "record.timestamp", "record.receiveTimestamp"
            ),
            src_ip=f"{payload_col}.connection.src_ip",
            src_port=f"{payload_col}.connection.src_port",
            dst_ip=f"{payload_col}.connection.dest_ip",
            dst_port=f"{payload_col}.connection.dest_port",
            protocol_num=f"{payload_col}.connection.protocol",
            direction_id=_parse_direction(
                f"{payload_col}.reporter", inbound="DEST", outbound="SRC"
            ),
            action="'Allowed'",
            packets=_parse_counter(f"{payload_col}.packets_sent"),
            bytes=_parse_counter(f"{payload_col}.bytes_sent"),
            unmapped=map_of(
                reporter=f"{payload_col}.reporter",
                src_instance=f"to_json({payload_col}.src_instance)",
                dest_instance=f"to_json({payload_col}.dest_instance)",
                src_vpc=f"{payload_col}.src_vpc",
                dest_vpc=f"{payload_col}.dest_vpc",
                subnetwork_name=f"{labels_col}.subnetwork_name",
                rtt_msec=f"{payload_col}.rtt_msec",
            ),
            raw_data="text",
        ),
    )


def unify_flows(flow_dfs: Iterable[DataFrame], *extra_columns: str) -> DataFrame:
    """Union flow events across clouds on ``UNIFIED_COLUMNS`` without dropping any rows."""
    direction = recode("direction_id", _DIRECTION_NAMES, "unknown")
    columns = {name: name for name in UNIFIED_COLUMNS} | {"flow_direction": direction}
    return union_all(
        events.selectExpr(*named(**columns), *extra_columns) for events in flow_dfs
    )


def _explode_azure_tuples(files: DataFrame) -> DataFrame:
    """Return one row per ``tuple`` with its parent fields, plus one row per unreadable file."""
    # Flatten within each row to number the tuples without a window function, avoiding a shuffle.
    tuples_expr = """
        flatten(array_compact(transform(record, r ->
            flatten(array_compact(transform(r.flowRecords.flows, f ->
                flatten(array_compact(transform(f.flowGroups, g ->
                    transform(g.flowTuples, t -> struct(
                        t AS tuple, g.rule AS rule, f.aclID AS acl_id, r.time AS record_time,
                        r.macAddress AS mac, r.targetResourceID AS target_resource_id)))))))))))"""
    return (
        files.selectExpr(
            *PROVENANCE_COLUMNS,
            "record",
            "if(is_readable, NULL, text) AS unreadable_text",
        )
        .selectExpr(
            "* EXCEPT (record)", f"posexplode_outer({tuples_expr}) AS (position, flow)"
        )
        .filter("flow IS NOT NULL OR NOT is_readable")
        .selectExpr("* EXCEPT (position, flow)", "position + 1 AS seq", "flow.*")
    )


def _parse_direction(expr: str, inbound: str, outbound: str) -> str:
    return recode(expr, {inbound: ocsf.INBOUND, outbound: ocsf.OUTBOUND}, ocsf.UNKNOWN)


def _parse_counter(expr: str) -> str:
    return f"coalesce({parse_integer(expr, 'bigint')}, 0L)"
