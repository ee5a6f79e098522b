"""Registry of supported cloud logs, each with its format, normalizer and bronze table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchfloor.normalize import audit, findings, flows, ocsf, resources
from watchfloor.sources import formats
from watchfloor.sources.logs import LogFormat


@dataclass(frozen=True)
class CloudLog:
    """Ingestion configuration for one type of cloud log.

    Attributes:
        name: The log name, also used as the bronze table name.
        stored_as: The OCSF event schema of the bronze table, or its DDL if the log is stored
            as delivered.
    """

    name: str
    format: LogFormat
    normalize: Callable[[DataFrame], DataFrame]
    stored_as: ocsf.EventSchema | str

    @property
    def schema(self) -> str:
        return (
            self.stored_as if isinstance(self.stored_as, str) else self.stored_as.schema
        )

    def bronze_rows(self, records: DataFrame) -> DataFrame:
        """Convert decoded records to bronze table rows, including the ``is_readable`` flag."""
        events = self.normalize(records)
        if isinstance(self.stored_as, str):
            return events
        return self.stored_as.nest(events, "is_readable")


AWS_AUDIT = CloudLog("aws_audit", formats.AWS_AUDIT, audit.aws_audit_events, ocsf.AUDIT)
AWS_FLOWS = CloudLog(
    "aws_flows", formats.AWS_FLOWS, flows.aws_flow_events, ocsf.NETWORK
)
AWS_FINDINGS = CloudLog(
    "aws_findings", formats.AWS_FINDINGS, findings.aws_finding_events, ocsf.FINDING
)
AWS_CONFIG = CloudLog(
    "aws_config",
    formats.AWS_CONFIG,
    resources.config_files,
    resources.CONFIG_FILE_SCHEMA,
)
AZURE_ACTIVITY = CloudLog(
    "azure_activity", formats.AZURE_ACTIVITY, audit.azure_activity_events, ocsf.AUDIT
)
AZURE_FLOWS = CloudLog(
    "azure_flows", formats.AZURE_FLOWS, flows.azure_flow_events, ocsf.NETWORK
)
GCP_AUDIT = CloudLog("gcp_audit", formats.GCP_AUDIT, audit.gcp_audit_events, ocsf.AUDIT)
GCP_FLOWS = CloudLog(
    "gcp_flows", formats.GCP_FLOWS, flows.gcp_flow_events, ocsf.NETWORK
)
GCP_FINDINGS = CloudLog(
    "gcp_findings", formats.GCP_FINDINGS, findings.gcp_finding_events, ocsf.FINDING
)
GCP_ASSETS = CloudLog(
    "gcp_assets", formats.GCP_ASSETS, resources.assets, resources.ASSET_SCHEMA
)

AUDIT_LOGS = (AWS_AUDIT, AZURE_ACTIVITY, GCP_AUDIT)
FINDING_LOGS = (AWS_FINDINGS, GCP_FINDINGS)
FLOW_LOGS = {"aws": AWS_FLOWS, "azure": AZURE_FLOWS, "gcp": GCP_FLOWS}
CLOUD_LOGS = {
    log.name: log
    for log in (*AUDIT_LOGS, *FLOW_LOGS.values(), *FINDING_LOGS, AWS_CONFIG, GCP_ASSETS)
}
