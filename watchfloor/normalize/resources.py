"""Cloud resource inventory records, which are stored as delivered and transformed downstream."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import named, recode
from watchfloor.functions.values import parse_iso_timestamp
from watchfloor.sources import formats
from watchfloor.sources.logs import arrival_sort_key

_LINEAGE_COLUMNS = (
    "source_id",
    "source_file",
    "landed_at AS ingested_at",
    "is_readable",
)
_LINEAGE_SCHEMA = "source_id bigint, source_file string, ingested_at timestamp"

CONFIG_FILE_SCHEMA = f"""
    {_LINEAGE_SCHEMA}, configuration_items array<{formats.AWS_CONFIG.record_type}>,
    raw_data string"""

ASSET_SCHEMA = f"""
    {_LINEAGE_SCHEMA}, name string, asset_type string, resource string, iam_policy string,
    ancestors array<string>, update_time string, raw_data string"""

# Initial schema for tables that add a column per source field through schema evolution.
EVOLVING_SCHEMA = f"{_LINEAGE_SCHEMA}, field_names array<string>, raw_data string"

CONFIG_CHANGE_SCHEMA = """
    file_id bigint, seq int, account_id string, region string, availability_zone string,
    resource_type string, resource_id string, resource_name string, arn string,
    capture_time timestamp, creation_time timestamp, status string, change_type string,
    configuration string, supplementary_configuration string, tags string,
    relationships array<struct<resource_type: string, resource_id: string>>,
    raw_relationships string, item_version string, state_id bigint, source_file string,
    ingested_at timestamp, refined_at timestamp"""

# Sort key that orders change records by the arrival of their source files.
ARRIVAL_ORDER = arrival_sort_key("file_id", "ingested_at")

# Change type for each configuration item status.
_CHANGE_TYPES = {
    "ResourceDiscovered": "INSERT",
    "OK": "UPDATE",
    "ResourceDeleted": "DELETE",
    "ResourceNotRecorded": "NOT_RECORDED",
}


def config_files(files: DataFrame) -> DataFrame:
    """Return one row per AWS Config history file, keeping raw text only for unreadable files."""
    return files.selectExpr(
        *_LINEAGE_COLUMNS,
        *named(configuration_items="record", raw_data="if(is_readable, NULL, text)"),
    )


def assets(records: DataFrame) -> DataFrame:
    """Return one row per GCP asset and export, keeping the raw text to preserve unknown keys."""
    return records.selectExpr(*_LINEAGE_COLUMNS, "record.*", "text AS raw_data")


def config_changes(files: DataFrame) -> DataFrame:
    """Explode :func:`config_files` rows into one change per item, numbered within its file."""
    items = files.selectExpr("*", "posexplode(configuration_items) AS (position, item)")
    return items.selectExpr(
        *named(
            file_id="source_id",
            seq="position + 1",
            account_id="item.awsAccountId",
            region="item.awsRegion",
            availability_zone="item.availabilityZone",
            resource_type="item.resourceType",
            resource_id="item.resourceId",
            resource_name="item.resourceName",
            arn="item.ARN",
            capture_time=parse_iso_timestamp("item.configurationItemCaptureTime"),
            creation_time=parse_iso_timestamp("item.resourceCreationTime"),
            status="item.configurationItemStatus",
            change_type=recode(
                "item.configurationItemStatus", _CHANGE_TYPES, "UNKNOWN"
            ),
            configuration="item.configuration",
            supplementary_configuration="item.supplementaryConfiguration",
            tags="item.tags",
            relationships="""transform(item.relationships, related -> struct(
                related.resourceType AS resource_type, related.resourceId AS resource_id))""",
            raw_relationships="to_json(item.relationships)",
            item_version="item.configurationItemVersion",
            state_id="item.configurationStateId",
        ),
        "source_file",
        "ingested_at",
        "current_timestamp() AS refined_at",
    )
