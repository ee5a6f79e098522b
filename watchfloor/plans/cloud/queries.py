"""Ingestion plans for each cloud log, and cross-cloud flow, audit and finding analyses."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchfloor.detection import cloud_activity, traffic
from watchfloor.functions.sql import literal, named_aggregates, named
from watchfloor.functions.values import parse_iso_timestamp, parse_integer
from watchfloor.jobs.alerts import ingest_flows
from watchfloor.normalize import cloud_logs, ocsf
from watchfloor.normalize.cloud_logs import CloudLog
from watchfloor.operators.rows import union_all
from watchfloor.plans.inputs import NOW, LandingInputs, create_scratch_catalog
from watchfloor.sources import formats
from watchfloor.sources.landing import LandingTable
from watchfloor.streaming.cloud_ingest import ingest_cloud_log
from watchfloor.streaming.evolving import (
    summarize_field_history,
    ingest_with_schema_evolution,
)
from watchfloor.streaming.live import ALLOWED_LATENESS, update_live_windows
from watchfloor.streaming.rollups import roll_up_flow_windows

FIRST_RUN_ENDS = NOW - timedelta(days=4)

_FILE_POSITION_COLUMNS = ("source_id AS file_id", "seq")
_LINE_ID_COLUMN = "source_id AS line_id"
_CONNECTION_COLUMNS = ("src_ip", "src_port", "dst_ip", "dst_port", "protocol_num")


def aws_audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest AWS API calls and classify them as sign-ins, account changes or other activity."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.AWS_AUDIT).selectExpr(
        *_FILE_POSITION_COLUMNS,
        "event_time",
        "class_uid",
        "activity_id",
        "type_uid",
        "status",
        "operation",
        "service",
        "actor_name",
        "src_ip",
        "src_domain",
        "user_agent",
        "region",
        "account_id",
    )


def azure_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and classify Azure activity log events, extracting their subscription and resource."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.AZURE_ACTIVITY).selectExpr(
        *_FILE_POSITION_COLUMNS,
        "event_time",
        "class_uid",
        "activity_id",
        "severity_id",
        "status",
        "operation",
        "actor_name",
        "region",
        "account_id",
        "resource_group",
        "resource_name",
    )


def gcp_audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and classify GCP audit entries, extracting their project and resource."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.GCP_AUDIT).selectExpr(
        _LINE_ID_COLUMN,
        "event_time",
        "class_uid",
        "activity_id",
        "severity_id",
        "status",
        "operation",
        "actor_name",
        "actor_type",
        "region",
        "account_id",
        "resource_type",
        "resource_name",
    )


def aws_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest AWS flow log lines as typed network events."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.AWS_FLOWS).selectExpr(
        _LINE_ID_COLUMN,
        "event_time",
        "start_time",
        "type_uid",
        "account_id",
        "region",
        "instance_uid",
        "vpc_uid",
        *_CONNECTION_COLUMNS,
        "protocol_ver",
        "direction_id",
        "action",
        "status AS log_status",
        "status_id",
        "packets",
        "bytes",
    )


def azure_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nested flow tuples in Azure flow log files as typed network events."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.AZURE_FLOWS).selectExpr(
        *_FILE_POSITION_COLUMNS,
        "event_time",
        "account_id",
        "region",
        *_CONNECTION_COLUMNS,
        "direction_id",
        "action",
        "packets",
        "bytes",
        *named(rule_name="unmapped['rule']", acl_id="unmapped['acl_id']"),
        "mac",
    )


def gcp_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest GCP flow log entries as typed network events."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.GCP_FLOWS).selectExpr(
        _LINE_ID_COLUMN,
        "event_time",
        "type_uid",
        "account_id",
        "region",
        *_CONNECTION_COLUMNS,
        "direction_id",
        "action",
        "packets",
        "bytes",
        "event_uid AS insert_id",
    )


def aws_finding_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every exported version of the AWS findings, mapping scores to severity levels."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.AWS_FINDINGS).selectExpr(
        _LINE_ID_COLUMN,
        "finding_uid",
        "event_time",
        "created_time",
        "class_uid",
        "type_uid",
        "severity_id",
        "severity",
        "finding_types[0] AS finding_type",
        "title",
        "description",
        *named(
            resource_type="resources[0].type",
            service_count=parse_integer("unmapped['service_count']", "bigint"),
        ),
        "account_id",
        "region",
    )


def gcp_finding_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every exported version of the GCP findings, normalizing state and severity."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.GCP_FINDINGS).selectExpr(
        _LINE_ID_COLUMN,
        "finding_uid",
        "event_time",
        "created_time",
        "activity_id",
        "type_uid",
        "status_id",
        "status",
        "severity_id",
        "severity",
        "title",
        *named(resource_name="resources[0].name", resource_type="resources[0].type"),
        "account_id",
        "region",
    )


def aws_config_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest AWS configuration files and return the item count and resource types per file."""
    resource_types_expr = "coalesce(configuration_items.resourceType, array())"
    return _ingest_to_bronze(spark, data_dir, cloud_logs.AWS_CONFIG).selectExpr(
        "source_id AS file_id",
        "source_file",
        "ingested_at",
        *named(
            item_count="array_size(configuration_items)",
            resource_types=f"sort_array(array_distinct(array_compact({resource_types_expr})))",
        ),
    )


def gcp_asset_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest GCP asset exports, keeping the source metadata for each line."""
    return _ingest_to_bronze(spark, data_dir, cloud_logs.GCP_ASSETS).selectExpr(
        _LINE_ID_COLUMN,
        "name AS asset_name",
        "asset_type",
        *named(update_time=parse_iso_timestamp("update_time")),
        "ancestors",
        "iam_policy IS NOT NULL AS has_iam_policy",
        "raw_data",
        "source_file",
        "ingested_at",
    )


def asset_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset table fields added by schema evolution and when each first appeared."""
    catalog, checkpoint = create_scratch_catalog(spark)
    asset_format = formats.GCP_ASSETS
    table = catalog["gcp_assets_evolving"]
    ingest_with_schema_evolution(
        asset_format,
        [LandingTable.named(data_dir, asset_format.landing_table)],
        checkpoint,
        table,
    )
    return summarize_field_history(
        table.read(), StructType.fromDDL(asset_format.record_type).names
    )


def unreadable_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable records per file across all JSON logs to expose gaps in coverage."""
    inputs = LandingInputs(spark, data_dir)
    unreadable_records = union_all(
        inputs.records(log)
        .filter("NOT is_readable")
        .selectExpr(f"{literal(name)} AS log_name", "source_file", "landed_at")
        for name, log in cloud_logs.CLOUD_LOGS.items()
    )
    return unreadable_records.groupBy("log_name", "source_file").agg(
        *named_aggregates(unreadable_count="count(*)", last_landed_at="max(landed_at)")
    )


def flows_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AWS, Azure and GCP network flows in a common schema."""
    return LandingInputs(spark, data_dir).flows()


def flow_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three flow streams into ten-minute windows per account."""
    catalog, checkpoint = create_scratch_catalog(spark)
    roll_up_flow_windows(
        LandingInputs(spark, data_dir).flow_stream(), checkpoint, catalog
    )
    return catalog["flow_windows"].read().drop("event_date")


def live_flow_windows(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = FIRST_RUN_ENDS,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return finalized ten-minute flow totals and late arrivals after two streaming runs."""
    inputs = LandingInputs(spark, data_dir)
    catalog, checkpoint = create_scratch_catalog(spark)
    for sources in (
        inputs.flow_sources(until=restart_at),
        inputs.flow_sources(after=restart_at),
    ):
        ingest_flows(sources, checkpoint, catalog)
        update_live_windows(
            catalog.flow_stream(), checkpoint, catalog, allowed_lateness
        )
    return catalog["live_flow_windows"].read()


def beacon_regularity(
    spark: SparkSession, data_dir: str, max_variation: float = 0.1
) -> DataFrame:
    """Measure how regularly each AWS instance contacts each external address and port."""
    return traffic.compute_beacon_regularity(
        LandingInputs(spark, data_dir).flows(["aws"]), max_variation
    )


def denied_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct blocked addresses per cloud, port and day."""
    return traffic.estimate_denied_endpoints(LandingInputs(spark, data_dir).flows())


def cross_cloud_audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily activity per identity across AWS, Azure and GCP."""
    inputs = LandingInputs(spark, data_dir)
    return cloud_activity.daily_identity_activity(
        map(inputs.events, cloud_logs.AUDIT_LOGS)
    )


def cross_cloud_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each AWS and GCP finding."""
    inputs = LandingInputs(spark, data_dir)
    return cloud_activity.get_latest_findings(
        map(inputs.events, cloud_logs.FINDING_LOGS)
    )


def _ingest_to_bronze(spark: SparkSession, data_dir: str, log: CloudLog) -> DataFrame:
    """Stream a log into a scratch bronze table and read it back, flattening OCSF events."""
    catalog, checkpoint = create_scratch_catalog(spark)
    source = LandingTable.named(data_dir, log.format.landing_table)
    ingest_cloud_log(log, [source], checkpoint, catalog[log.name])
    bronze = catalog[log.name].read()
    return (
        log.stored_as.flatten(bronze)
        if isinstance(log.stored_as, ocsf.EventSchema)
        else bronze
    )
