"""Inventory and change history reports for analysts and operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from watchfloor.functions.sql import literal, named
from watchfloor.functions.values import parse_json_object
from watchfloor.inventory.instances import INSTANCE_KEY, RESOURCE_KEY
from watchfloor.normalize.resources import ARRIVAL_ORDER
from watchfloor.operators.breakdown import aggregate_by_dimensions

_GROUP_NAMES = "sort_array(array_compact(security_groups.group_name))"
_DIMENSIONS = {
    "changes": ("change_type", "resource_type", "account_id"),
    "instances": (
        "account_id",
        "instance_state",
        "instance_type",
        "region",
        "availability_zone",
    ),
}


def instance_directory(inventory_df: DataFrame) -> DataFrame:
    """List every instance with its display name, tags, security group names and attachment counts."""
    # Parse as variant to preserve each value's original JSON type.
    tags = f"map_entries({parse_json_object('tags', 'map<string, variant>')})"
    string_tags = f"filter({tags}, tag -> schema_of_variant(tag.value) = 'STRING')"
    tag_list = f"transform({string_tags}, tag -> tag.key || '=' || string(tag.value))"
    return inventory_df.selectExpr(
        *INSTANCE_KEY,
        "coalesce(name_tag, '') AS display_name",
        "region",
        "instance_state",
        *named(
            tag_list=f"coalesce(sort_array({tag_list}), array())",
            security_group_names=_GROUP_NAMES,
            interface_count="size(interface_ids)",
            volume_count="size(volume_ids)",
            security_group_count="size(security_group_ids)",
        ),
    )


def instance_details(
    inventory_df: DataFrame, instance_id: str | None = None
) -> DataFrame:
    """Return the details shown beside each instance's timeline, optionally for one ``instance_id``."""
    if instance_id is not None:
        inventory_df = inventory_df.filter(f"instance_id = {literal(instance_id)}")
    return inventory_df.selectExpr(
        *INSTANCE_KEY,
        "name_tag",
        "region",
        "availability_zone",
        "instance_type",
        "instance_state",
        "launch_time",
        "image_id",
        "key_name",
        "iam_instance_profile_arn",
        "private_ip",
        "private_dns_name",
        "public_ip",
        "public_dns_name",
        *named(
            security_group_names=_GROUP_NAMES,
            storage_gb="aggregate(volumes, 0L, (total, disk) -> total + coalesce(disk.size_gb, 0))",
            unencrypted_volume_ids="filter(volumes, disk -> NOT disk.encrypted).id",
        ),
    )


def inventory_summary(changes_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Report row counts and latest capture times by dimension for both tables, to validate a run."""

    def summarize(subject: str, df: DataFrame, timestamp_col: str) -> DataFrame:
        dimensions = {name: name for name in _DIMENSIONS[subject]}
        counts_df = aggregate_by_dimensions(
            df, dimensions, row_count="count(*)", newest_capture=f"max({timestamp_col})"
        )
        return counts_df.selectExpr(f"{literal(subject)} AS subject", "*")

    changes_summary_df = summarize("changes", changes_df, "capture_time")
    return changes_summary_df.unionByName(
        summarize("instances", inventory_df, "last_capture_time")
    )


def get_latest_changes(changes_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recently captured changes."""
    return (
        changes_df.orderBy(
            desc("capture_time"), expr(ARRIVAL_ORDER).desc(), desc("seq")
        )
        .select(
            "file_id", "seq", *RESOURCE_KEY, "capture_time", "change_type", "status"
        )
        .limit(limit)
    )
