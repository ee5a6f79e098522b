"""Build the inventory, with one current, enriched row per compute instance."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import (
    literal,
    named_aggregates,
    named,
    is_in,
    recode,
    struct_of,
)
from watchfloor.functions.values import (
    parse_iso_timestamp,
    parse_json_object,
    parse_integer,
)
from watchfloor.normalize.resources import ARRIVAL_ORDER
from watchfloor.operators.lookup import LookupTable
from watchfloor.operators.merge import merge
from watchfloor.operators.rows import with_columns_evaluated_once, last_per_key
from watchfloor.storage.scratch import materialize

INSTANCE_KEY = ["account_id", "instance_id"]
RESOURCE_KEY = ["account_id", "resource_type", "resource_id"]

INSTANCE = "AWS::EC2::Instance"
INTERFACE = "AWS::EC2::NetworkInterface"
VOLUME = "AWS::EC2::Volume"
SECURITY_GROUP = "AWS::EC2::SecurityGroup"
SUBNET = "AWS::EC2::Subnet"
VPC = "AWS::EC2::VPC"
ATTACHMENT_KINDS = {
    INTERFACE: "interface",
    VOLUME: "volume",
    SECURITY_GROUP: "security_group",
}

INVENTORY_SCHEMA = """
    account_id string, instance_id string, arn string, resource_name string, region string,
    availability_zone string, name_tag string, instance_type string, instance_state string,
    image_id string, key_name string, platform string, architecture string, root_device_type string,
    root_device_name string, launch_time timestamp, private_ip string, private_dns_name string,
    public_ip string, public_dns_name string, iam_instance_profile_arn string,
    vpc_id string, vpc_cidr string, vpc_tenancy string, is_default_vpc boolean,
    subnet_id string, subnet_cidr string, subnet_zone string, subnet_available_ips int,
    network_interfaces array<struct<
        id: string, description: string, private_ip: string, public_ip: string, mac_address: string,
        status: string, subnet_id: string, vpc_id: string>>,
    volumes array<struct<
        id: string, size_gb: int, volume_type: string, encrypted: boolean, state: string,
        iops: int>>,
    security_groups array<struct<
        id: string, group_name: string, description: string, vpc_id: string, inbound_rules: string,
        outbound_rules: string>>,
    interface_ids array<string>, volume_ids array<string>, security_group_ids array<string>,
    tags string, raw_configuration string, raw_relationships string, creation_time timestamp,
    last_change_type string, last_capture_time timestamp, merge_action string"""

# Maps inventory string columns to their keys in the instance configuration JSON.
_INSTANCE_STRING_FIELDS = {
    "instance_type": "instanceType",
    "image_id": "imageId",
    "key_name": "keyName",
    "platform": "platform",
    "architecture": "architecture",
    "root_device_type": "rootDeviceType",
    "root_device_name": "rootDeviceName",
    "private_ip": "privateIpAddress",
    "private_dns_name": "privateDnsName",
    "public_ip": "publicIpAddress",
    "public_dns_name": "publicDnsName",
    "vpc_id": "vpcId",
    "subnet_id": "subnetId",
}
_INSTANCE_CONFIG_SCHEMA = f"""struct<
    {", ".join(f"{key}: string" for key in _INSTANCE_STRING_FIELDS.values())},
    state: string, launchTime: string, iamInstanceProfile: struct<arn: string>>"""

# Combined configuration schema for all related resource types, and the fields selected per type.
_RELATED_CONFIG_SCHEMA = """struct<
    description: string, privateIpAddress: string, association: struct<publicIp: string>,
    macAddress: string, status: string, subnetId: string, vpcId: string, size: string,
    volumeType: string, encrypted: boolean, state: string, iops: string, groupName: string,
    ipPermissions: string, ipPermissionsEgress: string, cidrBlock: string, availabilityZone: string,
    availableIpAddressCount: string, instanceTenancy: string, isDefault: boolean>"""
_RELATED_RESOURCE_FIELDS = {
    INTERFACE: {
        "description": "config.description",
        "private_ip": "config.privateIpAddress",
        "public_ip": "config.association.publicIp",
        "mac_address": "config.macAddress",
        "status": "config.status",
        "subnet_id": "config.subnetId",
        "vpc_id": "config.vpcId",
    },
    VOLUME: {
        "size_gb": parse_integer("config.size"),
        "volume_type": "config.volumeType",
        "encrypted": "config.encrypted",
        "state": "config.state",
        "iops": parse_integer("config.iops"),
    },
    SECURITY_GROUP: {
        "group_name": "config.groupName",
        "description": "config.description",
        "vpc_id": "config.vpcId",
        "inbound_rules": "config.ipPermissions",
        "outbound_rules": "config.ipPermissionsEgress",
    },
    SUBNET: {
        "subnet_cidr": "config.cidrBlock",
        "subnet_zone": "config.availabilityZone",
        "subnet_available_ips": parse_integer("config.availableIpAddressCount"),
    },
    VPC: {
        "vpc_cidr": "config.cidrBlock",
        "vpc_tenancy": "config.instanceTenancy",
        "is_default_vpc": "config.isDefault",
    },
}


def get_latest_state(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per resource by capture time, not arrival. Deletions are kept."""
    return last_per_key(
        changes_df.dropna(subset=RESOURCE_KEY),
        RESOURCE_KEY,
        ["capture_time", ARRIVAL_ORDER, "seq"],
        change_count="count(*)",
    )


def get_current_instances(changes_df: DataFrame) -> DataFrame:
    """Return the inventory columns derived from each instance's latest change, without enrichment."""
    return _parse_instances(get_latest_state(changes_df))


def get_instance_attachments(changes_df: DataFrame) -> DataFrame:
    """Return one row per instance and attached network interface, volume or security group."""

    def get_resource_field(resource_type: str, name: str) -> str:
        return _if_resource_type(
            resource_type, _RELATED_RESOURCE_FIELDS[resource_type][name]
        )

    latest_df = _materialize_latest_state(changes_df, [INSTANCE, *ATTACHMENT_KINDS])
    return _join_related_resources(_parse_instances(latest_df), latest_df).selectExpr(
        *INSTANCE_KEY,
        *named(
            kind=recode("resource_type", ATTACHMENT_KINDS), attached_id="resource_id"
        ),
        "change_type",
        *named(
            private_ip=get_resource_field(INTERFACE, "private_ip"),
            public_ip=get_resource_field(INTERFACE, "public_ip"),
            size_gb=get_resource_field(VOLUME, "size_gb"),
            volume_type=get_resource_field(VOLUME, "volume_type"),
            encrypted=get_resource_field(VOLUME, "encrypted"),
            group_name=get_resource_field(SECURITY_GROUP, "group_name"),
            inbound_rule_count=f"json_array_length({get_resource_field(SECURITY_GROUP, 'inbound_rules')})",
        ),
    )


def build_instance_inventory(changes_df: DataFrame) -> DataFrame:
    """Build ``INVENTORY_SCHEMA`` rows: instances enriched with their related resources' latest state."""

    def collect_resources(resource_type: str) -> str:
        resource_struct = struct_of(
            id="resource_id", **_RELATED_RESOURCE_FIELDS[resource_type]
        )
        return f"sort_array(collect_list({_if_resource_type(resource_type, resource_struct)}))"

    latest_df = _materialize_latest_state(
        changes_df, [INSTANCE, *_RELATED_RESOURCE_FIELDS]
    )
    instances_df = _parse_instances(latest_df)
    # Each collected list is bounded by the size of the instance's relationships array.
    related_resources_df = (
        _join_related_resources(instances_df, latest_df)
        .groupBy(*INSTANCE_KEY)
        .agg(
            *named_aggregates(
                interfaces=collect_resources(INTERFACE),
                disks=collect_resources(VOLUME),
                groups=collect_resources(SECURITY_GROUP),
                subnet=f"get({collect_resources(SUBNET)}, 0)",
                vpc=f"get({collect_resources(VPC)}, 0)",
            )
        )
    )
    return instances_df.join(related_resources_df, INSTANCE_KEY, "left").selectExpr(
        "* EXCEPT (relationships, interfaces, disks, groups, subnet, vpc)",
        *(f"vpc.{name}" for name in _RELATED_RESOURCE_FIELDS[VPC]),
        *(f"subnet.{name}" for name in _RELATED_RESOURCE_FIELDS[SUBNET]),
        *named(
            network_interfaces="coalesce(interfaces, array())",
            volumes="coalesce(disks, array())",
            security_groups="coalesce(groups, array())",
            interface_ids="network_interfaces.id",
            volume_ids="volumes.id",
            security_group_ids="security_groups.id",
        ),
    )


def merge_inventory(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df``, replacing an existing row only if the capture time is strictly newer."""
    is_newer = "new.last_capture_time > old.last_capture_time"
    return merge(existing_df, updates_df, INSTANCE_KEY, condition=is_newer)


def _if_resource_type(resource_type: str, value: str) -> str:
    return f"if(resource_type = {literal(resource_type)}, {value}, NULL)"


def _materialize_latest_state(
    changes_df: DataFrame, resource_types: list[str]
) -> DataFrame:
    """Materialize the latest state for ``resource_types``, since it is read several times.

    This also gives the join in :func:`_join_related_resources` its own shuffles, so adaptive query
    execution can split skewed partitions when most instances share a VPC or security group.
    """
    return materialize(
        get_latest_state(changes_df.filter(is_in("resource_type", resource_types)))
    )


def _parse_instances(latest_df: DataFrame) -> DataFrame:
    """Parse each instance's latest change into inventory columns."""
    parsed_df = with_columns_evaluated_once(
        latest_df.filter(f"resource_type = {literal(INSTANCE)}"),
        config=parse_json_object("configuration", _INSTANCE_CONFIG_SCHEMA),
    )
    return parsed_df.selectExpr(
        "account_id",
        "resource_id AS instance_id",
        "arn",
        "resource_name",
        "region",
        "availability_zone",
        "creation_time",
        "tags",
        "relationships",
        "raw_relationships",
        *named(
            **{name: f"config.{key}" for name, key in _INSTANCE_STRING_FIELDS.items()},
            name_tag=f"{parse_json_object('tags', 'struct<Name: string>')}.Name",
            # The state may be an object or a JSON-encoded string; reading it as a string handles both.
            instance_state=f"{parse_json_object('config.state', 'struct<name: string>')}.name",
            launch_time=parse_iso_timestamp("config.launchTime"),
            iam_instance_profile_arn="config.iamInstanceProfile.arn",
            raw_configuration="configuration",
            last_change_type="change_type",
            last_capture_time="capture_time",
        ),
    )


def _join_related_resources(instances_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Inner join each instance to its attachments, subnet and VPC, with their parsed ``config``."""
    attachments = (
        f"filter(relationships, r -> {is_in('r.resource_type', ATTACHMENT_KINDS)})"
    )
    subnet = struct_of(resource_type=literal(SUBNET), resource_id="subnet_id")
    vpc = struct_of(resource_type=literal(VPC), resource_id="vpc_id")
    references = (
        f"array_union(coalesce({attachments}, array()), array({subnet}, {vpc}))"
    )
    config = parse_json_object("configuration", _RELATED_CONFIG_SCHEMA)
    resources_df = latest_df.filter(f"resource_type != {literal(INSTANCE)}").selectExpr(
        *RESOURCE_KEY, "change_type", *named(config=config)
    )
    references_df = instances_df.selectExpr(*INSTANCE_KEY, f"inline({references})")
    # The join key can be skewed because most instances may share one VPC.
    return LookupTable.of(resources_df).join(references_df, RESOURCE_KEY)
