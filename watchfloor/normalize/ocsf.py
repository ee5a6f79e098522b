"""Flat and nested schemas for Open Cybersecurity Schema Framework (OCSF) event classes.

Normalizers and analyses work on flat columns. Bronze tables store the same values in OCSF's nested
form. :class:`EventSchema` converts between the two.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchfloor.functions.sql import literal, named, recode, struct_of

VERSION = "1.1.0"

# OCSF class IDs.
SECURITY_FINDING = 2001
DETECTION_FINDING = 2004
ACCOUNT_CHANGE = 3001
AUTHENTICATION = 3002
NETWORK_ACTIVITY = 4001
API_ACTIVITY = 6003

# OCSF enum values. In every enum, 0 means unknown.
UNKNOWN = 0
CREATE, READ, UPDATE, DELETE = 1, 2, 3, 4
FINDING_CLOSED = 3
TRAFFIC = 6
SUCCESS, FAILURE = 1, 2
INBOUND, OUTBOUND = 1, 2
INFORMATIONAL = 1
LOW = 2
MEDIUM = 3
HIGH = 4
CRITICAL = 5
FATAL = 6
SEVERITY_LABELS = (
    "Unknown",
    "Informational",
    "Low",
    "Medium",
    "High",
    "Critical",
    "Fatal",
)

SEVERITY_LABEL = recode("severity_id", dict(enumerate(SEVERITY_LABELS)), "Other")

# Derived and default attributes that normalizers can omit.
_DERIVED_COLUMNS = {
    "category_uid": "class_uid DIV 1000",
    "type_uid": "class_uid * 100 + activity_id",
    "severity": SEVERITY_LABEL,
    "action_id": recode("action", {"Allowed": 1, "Denied": 2}, UNKNOWN),
    "ocsf_version": literal(VERSION),
    "vendor": "provider",
    "seq": "1",
}


@dataclass(frozen=True)
class EventSchema:
    """Schema of an event class, mapping each flat column to its dotted nested path and type."""

    attributes: Mapping[str, tuple[str, str]]

    @property
    def schema(self) -> str:
        """The nested schema as a DDL string."""

        def build_fields_ddl(node: dict) -> str:
            return ", ".join(
                f"`{key}` {build_type_ddl(child)}" for key, child in node.items()
            )

        def build_type_ddl(node: dict | str) -> str:
            return (
                f"struct<{build_fields_ddl(node)}>"
                if isinstance(node, dict)
                else self.attributes[node][1]
            )

        return build_fields_ddl(self._tree())

    def nest(self, events: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert flat events to nested form. Missing attributes are derived or set to null."""
        input_columns = set(events.columns)

        def build_expr(node: dict | str) -> str:
            if isinstance(node, dict):
                return struct_of(
                    **{key: build_expr(child) for key, child in node.items()}
                )
            source_expr = (
                node if node in input_columns else _DERIVED_COLUMNS.get(node, "NULL")
            )
            return f"cast({source_expr} AS {self.attributes[node][1]})"

        nested_columns = {key: build_expr(child) for key, child in self._tree().items()}
        return events.selectExpr(*named(**nested_columns), *extra_columns)

    def flatten(self, events: DataFrame, *extra_columns: str) -> DataFrame:
        """Flatten nested events. Parquet column pruning skips fields that a query does not use."""
        paths = {column: path for column, (path, _) in self.attributes.items()}
        return events.selectExpr(*named(**paths), *extra_columns)

    def _tree(self) -> dict:
        """Build nested dictionaries from the attribute paths, with flat column names as leaves."""
        root: dict = {}
        for column, (path, _) in self.attributes.items():
            *parents, leaf = path.split(".")
            node = root
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = column
        return root


_BASE_EVENT_FIELDS = {
    "event_time": ("time", "timestamp"),
    "class_uid": ("class_uid", "int"),
    "category_uid": ("category_uid", "int"),
    "activity_id": ("activity_id", "int"),
    "type_uid": ("type_uid", "bigint"),
    "severity_id": ("severity_id", "int"),
    "severity": ("severity", "string"),
    "status_id": ("status_id", "int"),
    "ocsf_version": ("metadata.version", "string"),
    "product": ("metadata.product.name", "string"),
    "raw_data": ("raw_data", "string"),
    "source_file": ("source_file", "string"),
    "landed_at": ("ingested_at", "timestamp"),
}

_CLOUD_EVENT_FIELDS = _BASE_EVENT_FIELDS | {
    "source_id": ("source_id", "bigint"),
    "seq": ("seq", "int"),
    "status": ("status", "string"),
    "provider": ("cloud.provider", "string"),
    "region": ("cloud.region", "string"),
    "account_id": ("cloud.account.uid", "string"),
    "vendor": ("metadata.product.vendor_name", "string"),
    "event_uid": ("metadata.uid", "string"),
    "log_name": ("metadata.log_name", "string"),
    "unmapped": ("unmapped", "map<string, string>"),
}

AUDIT = EventSchema(
    _CLOUD_EVENT_FIELDS
    | {
        "status_code": ("status_code", "string"),
        "status_detail": ("status_detail", "string"),
        "operation": ("api.operation", "string"),
        "service": ("api.service.name", "string"),
        "actor_name": ("actor.user.name", "string"),
        "actor_uid": ("actor.user.uid", "string"),
        "actor_type": ("actor.user.type", "string"),
        "credential_uid": ("actor.user.credential_uid", "string"),
        "actor_account_id": ("actor.user.account.uid", "string"),
        "session_issuer": ("actor.session.issuer", "string"),
        "src_ip": ("src_endpoint.ip", "string"),
        "src_domain": ("src_endpoint.domain", "string"),
        "user_agent": ("http_request.user_agent", "string"),
        "resource_uid": ("resource.uid", "string"),
        "resource_name": ("resource.name", "string"),
        "resource_type": ("resource.type", "string"),
        "resource_namespace": ("resource.namespace", "string"),
        "resource_group": ("resource.group.name", "string"),
        "resource_account_id": ("resource.owner.account.uid", "string"),
    }
)

NETWORK = EventSchema(
    _CLOUD_EVENT_FIELDS
    | {
        "start_time": ("start_time_dt", "timestamp"),
        "end_time": ("end_time_dt", "timestamp"),
        "action": ("action", "string"),
        "action_id": ("action_id", "int"),
        "src_ip": ("src_endpoint.ip", "string"),
        "src_port": ("src_endpoint.port", "int"),
        "mac": ("src_endpoint.mac", "string"),
        "instance_uid": ("src_endpoint.instance_uid", "string"),
        "interface_uid": ("src_endpoint.interface_uid", "string"),
        "vpc_uid": ("src_endpoint.vpc_uid", "string"),
        "subnet_uid": ("src_endpoint.subnet_uid", "string"),
        "dst_ip": ("dst_endpoint.ip", "string"),
        "dst_port": ("dst_endpoint.port", "int"),
        "protocol_num": ("connection_info.protocol_num", "int"),
        "protocol_ver": ("connection_info.protocol_ver", "string"),
        "tcp_flags": ("connection_info.tcp_flags", "int"),
        "direction_id": ("connection_info.direction_id", "int"),
        "packets": ("traffic.packets", "bigint"),
        "bytes": ("traffic.bytes", "bigint"),
    }
)

FINDING = EventSchema(
    _CLOUD_EVENT_FIELDS
    | {
        "finding_uid": ("finding_info.uid", "string"),
        "title": ("finding_info.title", "string"),
        "description": ("finding_info.desc", "string"),
        "finding_types": ("finding_info.types", "array<string>"),
        "created_time": ("finding_info.created_time", "timestamp"),
        "modified_time": ("finding_info.modified_time", "timestamp"),
        "feature": ("metadata.product.feature.name", "string"),
        "resources": (
            "resources",
            "array<struct<type: string, name: string, cloud_partition: string, data: string>>",
        ),
    }
)

HOST = EventSchema(
    _BASE_EVENT_FIELDS
    | {
        "message": ("message", "string"),
        "actor_name": ("actor.user.name", "string"),
        "actor_uid": ("actor.user.uid", "string"),
        "hostname": ("device.hostname", "string"),
        "os_type": ("device.os.type", "string"),
        "source_name": ("metadata.log_name", "string"),
        "event_code": ("metadata.event_code", "int"),
        "source_type": ("metadata.labels.source_type", "string"),
        "obfuscated": ("metadata.labels.obfuscated", "boolean"),
        "audit_type": ("metadata.labels.audit_type", "string"),
        "win_event_type": ("metadata.labels.win_event_type", "string"),
    }
)
