"""Normalize AWS and GCP findings to flat ``ocsf.FINDING`` events with a common severity scale."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import literal, map_of, named, struct_of
from watchfloor.functions.text import classify, path_segment
from watchfloor.functions.values import parse_iso_timestamp
from watchfloor.normalize import ocsf
from watchfloor.sources.logs import PROVENANCE_COLUMNS

# AWS scores findings from 0 to 10. A missing score is treated as critical rather than ignored.
_AWS_SEVERITY = f"""CASE WHEN record.severity = 0 THEN {ocsf.UNKNOWN}
                         WHEN record.severity < 4 THEN {ocsf.LOW}
                         WHEN record.severity < 7 THEN {ocsf.MEDIUM}
                         WHEN record.severity < 9 THEN {ocsf.HIGH}
                         ELSE {ocsf.CRITICAL} END"""
_GCP_SEVERITIES = {
    r"(?i)\Acritical\z": ocsf.CRITICAL,
    r"(?i)\Ahigh\z": ocsf.HIGH,
    r"(?i)\Amedium\z": ocsf.MEDIUM,
    r"(?i)\Alow\z": ocsf.LOW,
}


def aws_finding_events(records: DataFrame) -> DataFrame:
    """Return one event per exported version of an AWS GuardDuty finding."""
    return records.selectExpr(
        *PROVENANCE_COLUMNS,
        *named(
            provider="'AWS'",
            product="'GuardDuty'",
            feature="record.service.serviceName",
            account_id="record.accountId",
            region="record.region",
            class_uid=literal(ocsf.DETECTION_FINDING),
            activity_id=literal(ocsf.CREATE),
            severity_id=_AWS_SEVERITY,
            status_id=literal(ocsf.SUCCESS),
            status="'Success'",
            event_time=parse_iso_timestamp("record.updatedAt"),
            created_time=parse_iso_timestamp("record.createdAt"),
            modified_time=parse_iso_timestamp("record.updatedAt"),
            finding_uid="record.id",
            finding_types="array(record.type)",
            title="record.title",
            description="record.description",
            resources=_single_resource_array(
                kind="get_json_object(record.resource, '$.resourceType')",
                data="record.resource",
            ),
            unmapped=map_of(
                service_action="record.service.action",
                service_evidence="record.service.evidence",
                service_count="record.service.count",
                service_detector_id="record.service.detectorId",
            ),
            raw_data="text",
        ),
    )


def gcp_finding_events(records: DataFrame) -> DataFrame:
    """Return one event per exported version of a GCP finding, marking inactive ones as closed."""
    finding_col = "record.finding"
    state_col = "record.finding.state"
    return records.selectExpr(
        *PROVENANCE_COLUMNS,
        *named(
            provider="'GCP'",
            product="'Security Command Center'",
            feature=f"{finding_col}.parent",
            account_id=f"coalesce({path_segment('record.resource.project', 2)}, 'unknown')",
            region="coalesce(record.resource.location, 'global')",
            class_uid=literal(ocsf.SECURITY_FINDING),
            activity_id=classify(
                state_col, {r"(?i)\Ainactive\z": ocsf.FINDING_CLOSED}, ocsf.CREATE
            ),
            severity_id=classify(
                f"{finding_col}.severity", _GCP_SEVERITIES, ocsf.UNKNOWN
            ),
            status_id=classify(
                state_col, {r"(?i)\Aactive\z": ocsf.SUCCESS}, ocsf.UNKNOWN
            ),
            status=f"coalesce({state_col}, 'Unknown')",
            event_time=parse_iso_timestamp(
                f"{finding_col}.eventTime", f"{finding_col}.createTime"
            ),
            created_time=parse_iso_timestamp(f"{finding_col}.createTime"),
            modified_time=parse_iso_timestamp(f"{finding_col}.eventTime"),
            finding_uid=f"{finding_col}.name",
            finding_types=f"array({finding_col}.category)",
            title=f"{finding_col}.category",
            description=f"{finding_col}.description",
            resources=_single_resource_array(
                kind="record.resource.type",
                name=f"{finding_col}.resourceName",
                partition="record.resource.projectDisplayName",
            ),
            unmapped=map_of(
                source_properties=f"{finding_col}.sourceProperties",
                finding_class=f"{finding_col}.findingClass",
                mute=f"{finding_col}.mute",
                mute_update_time=f"{finding_col}.muteUpdateTime",
                external_uri=f"{finding_col}.externalUri",
            ),
            raw_data="text",
        ),
    )


def _single_resource_array(
    kind: str, name: str = "NULL", partition: str = "NULL", data: str = "NULL"
) -> str:
    fields = {"type": kind, "name": name, "cloud_partition": partition, "data": data}
    return f"array({struct_of(**{key: f'string({expr})' for key, expr in fields.items()})})"
