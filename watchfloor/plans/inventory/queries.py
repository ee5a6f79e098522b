"""Plans for configuration changes, the instance inventory and instance timelines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.sql import literal
from watchfloor.inventory import instances, reports, timeline
from watchfloor.jobs.inventory import run_inventory, update_inventory
from watchfloor.normalize.cloud_logs import AWS_AUDIT, AWS_CONFIG
from watchfloor.plans.inputs import NOW, LandingInputs, create_scratch_catalog
from watchfloor.sources.landing import LandingTable
from watchfloor.streaming.cloud_ingest import ingest_cloud_log, append_config_changes

DOMAIN = "aws.example"
STORED_UNTIL = NOW - timedelta(days=14)


def config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of all cloud resources by streaming from the raw bronze table."""
    catalog, checkpoint = create_scratch_catalog(spark)
    ingest_cloud_log(
        AWS_CONFIG, _config_sources(data_dir), checkpoint, catalog[AWS_CONFIG.name]
    )
    append_config_changes(checkpoint, catalog)
    changes = catalog["config_changes"].read()
    return changes.select(
        "file_id",
        "seq",
        "account_id",
        "region",
        "availability_zone",
        "resource_type",
        "resource_id",
        "capture_time",
        "creation_time",
        "status",
        "change_type",
        "configuration",
        "tags",
        "relationships",
    )


def resource_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each cloud resource."""
    changes = LandingInputs(spark, data_dir).config_changes()
    return instances.get_latest_state(
        changes.select(
            *instances.RESOURCE_KEY,
            "file_id",
            "seq",
            "capture_time",
            "change_type",
            "region",
            "availability_zone",
            "configuration",
            "tags",
            "relationships",
            "ingested_at",
        )
    ).drop("ingested_at")


def newest_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently captured changes as a data freshness check."""
    return reports.get_latest_changes(LandingInputs(spark, data_dir).config_changes())


def instance_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each instance's interfaces, volumes and security groups."""
    return instances.get_instance_attachments(
        LandingInputs(spark, data_dir).config_changes()
    )


def instance_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily inventory job and return one enriched row per compute instance."""
    catalog, checkpoint = create_scratch_catalog(spark)
    run_inventory(_config_sources(data_dir), checkpoint, catalog)
    inventory = catalog["instance_inventory"].read()
    return inventory.selectExpr(
        "account_id",
        "instance_id",
        "region",
        "availability_zone",
        "name_tag",
        "instance_type",
        "instance_state",
        "launch_time",
        "private_ip",
        "public_ip",
        "private_dns_name",
        "vpc_id",
        "vpc_cidr",
        "subnet_id",
        "subnet_cidr",
        "interface_ids",
        "volume_ids",
        "security_group_ids",
        "last_change_type",
        "last_capture_time",
    )


def inventory_merge(
    spark: SparkSession, data_dir: str, stored_until: datetime = STORED_UNTIL
) -> DataFrame:
    """Merge the full inventory into a baseline built from files ingested up to ``stored_until``."""
    changes, (catalog, _) = LandingInputs(
        spark, data_dir
    ).config_changes(), create_scratch_catalog(spark)
    update_inventory(catalog, changes.filter(f"ingested_at <= {literal(stored_until)}"))
    update_inventory(catalog, changes)
    inventory = catalog["instance_inventory"].read()
    return inventory.select(
        "account_id",
        "instance_id",
        "merge_action",
        "instance_type",
        "instance_state",
        "private_ip",
        "subnet_cidr",
        "volume_ids",
        "last_change_type",
        "last_capture_time",
    )


def instance_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List instances for selection, with their display names, tags and security groups."""
    return reports.instance_directory(LandingInputs(spark, data_dir).inventory())


def instance_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image, key, role, addresses, groups and storage of each instance."""
    return reports.instance_details(LandingInputs(spark, data_dir).inventory())


def config_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and instances by several dimensions to validate the daily run."""
    inputs = LandingInputs(spark, data_dir)
    return reports.inventory_summary(inputs.config_changes(), inputs.instances())


def instance_api_calls(
    spark: SparkSession, data_dir: str, domain: str = DOMAIN
) -> DataFrame:
    """Return compute API calls with their client tool and referenced resources."""
    return timeline.extract_compute_api_calls(
        LandingInputs(spark, data_dir).events(AWS_AUDIT), domain
    )


def instance_timeline(
    spark: SparkSession, data_dir: str, domain: str = DOMAIN
) -> DataFrame:
    """Build a timeline of API calls and configuration changes for each instance."""
    return timeline.build_instance_timeline(
        timeline.build_timeline_entries(
            *_load_instances_and_entries(spark, data_dir, domain)
        )
    )


def service_poll_collapse(
    spark: SparkSession, data_dir: str, domain: str = DOMAIN
) -> DataFrame:
    """Return instance timelines with consecutive service polls collapsed into one entry."""
    return timeline.collapse_service_polls(
        *_load_instances_and_entries(spark, data_dir, domain)
    )


def service_poll_members(
    spark: SparkSession, data_dir: str, domain: str = DOMAIN
) -> DataFrame:
    """Return the individual polls in each collapsed entry for analyst drill-down."""
    return timeline.get_collapsed_polls(
        timeline.build_timeline_entries(
            *_load_instances_and_entries(spark, data_dir, domain)
        )
    )


def _config_sources(data_dir: str) -> list[LandingTable]:
    return [LandingTable.named(data_dir, AWS_CONFIG.format.landing_table)]


def _load_instances_and_entries(
    spark: SparkSession, data_dir: str, domain: str
) -> tuple[DataFrame, DataFrame]:
    """Return the instances and the account-level timeline entries."""
    inputs = LandingInputs(spark, data_dir)
    api_calls = instance_api_calls(spark, data_dir, domain)
    return inputs.instances(), timeline.build_account_entries(
        api_calls, inputs.config_changes()
    )
