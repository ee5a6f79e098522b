"""Per-instance activity timeline combining API calls and configuration changes."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import array_of, literal, named_aggregates, named, is_in
from watchfloor.functions.text import classify, matches, null_if_empty
from watchfloor.functions.values import parse_json_object
from watchfloor.inventory.instances import INSTANCE_KEY
from watchfloor.operators.lookup import LookupTable, salted_join
from watchfloor.operators.rows import with_columns_evaluated_once, union_all
from watchfloor.operators.running import with_row_number, with_running_aggregates
from watchfloor.storage.scratch import materialize

PROVIDER_DOMAIN = "amazonaws.com"
# Calls made by the provider's own services are hidden by default.
DEFAULT_ORIGINS = ("iac", "console", "cli", "sdk", "unknown", "config")

# Request and response fields that hold resource IDs. Variants preserve each value's JSON type.
_PARAMETERS_SCHEMA = (
    "struct<instanceId: variant, instancesSet: variant, resourcesSet: variant>"
)
_ID_SETS = {
    "request.instancesSet": "instanceId",
    "response.instancesSet": "instanceId",
    "request.resourcesSet": "resourceId",
}

_SORT_COLUMNS = ("event_time", "entry_type", "file_id", "seq")
_IS_POLL = "origin = 'service' AND is_read_only"


def extract_compute_api_calls(
    audit_events: DataFrame, domain: str = PROVIDER_DOMAIN
) -> DataFrame:
    """Extract EC2 API calls with their origin (client type) and referenced resource IDs.

    Args:
        domain: Domain suffix of the provider's service names and service user agents.
    """
    console_domain = "aws.amazon.com" if domain == PROVIDER_DOMAIN else domain
    origin_patterns = {
        "Terraform": "iac",
        rf"\Qconsole.{console_domain}\E": "console",
        "aws-cli": "cli",
        "boto3|aws-sdk": "sdk",
        rf"\Q.{domain}\E\z": "service",
    }
    calls = with_columns_evaluated_once(
        audit_events.filter(f"service = {literal('ec2.' + domain)}"),
        request=parse_json_object("unmapped['request_parameters']", _PARAMETERS_SCHEMA),
        response=parse_json_object("unmapped['response_elements']", _PARAMETERS_SCHEMA),
    )
    id_arrays = (
        f"""transform(try_variant_get({id_set}, '$.items', 'array<variant>'),
                      item -> try_variant_get(item, '$.{key}', 'variant'))"""
        for id_set, key in _ID_SETS.items()
    )
    raw_ids = (
        f"flatten(array_compact({array_of(['array(request.instanceId)', *id_arrays])}))"
    )
    string_ids = f"transform({raw_ids}, id -> if(schema_of_variant(id) = 'STRING', string(id), NULL))"
    valid_ids = f"filter({string_ids}, id -> id != '')"
    is_read_operation = matches("operation", r"\A(?:Describe|Get|List)")
    return calls.selectExpr(
        "source_id AS file_id",
        "seq",
        "account_id",
        "event_time",
        "operation",
        "actor_name",
        "status",
        *named(
            origin=classify("user_agent", origin_patterns, "unknown"),
            is_read_only=f"{is_read_operation} IS TRUE",
            referenced_ids=f"sort_array(array_distinct({valid_ids}))",
        ),
    )


def build_account_entries(api_calls: DataFrame, changes: DataFrame) -> DataFrame:
    """Union API calls and configuration changes into entries keyed by ``subject``.

    ``subject`` is "/" followed by the resource ID, or empty for account-wide entries.
    """
    api_entries = api_calls.selectExpr(
        "*", "explode_outer(referenced_ids) AS resource_id"
    ).selectExpr(
        "account_id",
        "file_id",
        "seq",
        "event_time",
        "operation",
        "origin",
        "is_read_only",
        *named(
            subject="coalesce('/' || resource_id, '')",
            entry_type="'api'",
            actor=f"coalesce({null_if_empty('actor_name')}, 'unknown')",
            is_failure="status <=> 'Failure'",
        ),
    )
    config_entries = changes.filter(
        "startswith(resource_type, 'AWS::EC2::')"
    ).selectExpr(
        "account_id",
        "file_id",
        "seq",
        *named(
            event_time="capture_time",
            operation="'Config ' || change_type",
            origin="'config'",
            is_read_only="false",
            subject="'/' || resource_id",
            entry_type="'config'",
            actor="'AWS Config'",
            is_failure="false",
        ),
    )
    return api_entries.unionByName(config_entries).filter("event_time IS NOT NULL")


def build_timeline_entries(instances: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each instance to its own entries and to its account-wide entries.

    ``entries`` is the output of :func:`build_account_entries`. The result is unordered.
    """
    subject_expr = "explode(array('/' || instance_id, '')) AS subject"
    instance_lookup = LookupTable.of(instances.selectExpr(*INSTANCE_KEY, subject_expr))
    # Row numbering reads its input twice (first to sample); materialize to parse the logs once.
    matched_entries = materialize(
        instance_lookup.join(entries, ["account_id", "subject"], "left_semi")
    )
    return instance_lookup.join(matched_entries, ["account_id", "subject"]).drop(
        "subject"
    )


def build_instance_timeline(entries: DataFrame) -> DataFrame:
    """Number each instance's entries in chronological order."""
    return with_row_number(
        entries, INSTANCE_KEY, _SORT_COLUMNS, "entry_number"
    ).selectExpr(
        *INSTANCE_KEY,
        "entry_number",
        "event_time",
        "entry_type",
        "operation",
        "actor",
        "origin",
        "is_read_only",
        "is_failure",
        *named(shown_by_default=_is_visible(DEFAULT_ORIGINS, read_only=False)),
    )


def filter_timeline(
    timeline: DataFrame,
    origins: Collection[str] = DEFAULT_ORIGINS,
    read_only: bool = False,
) -> DataFrame:
    """Filter entries by ``origins``, excluding read-only calls unless ``read_only`` is set."""
    return timeline.filter(_is_visible(origins, read_only))


def collapse_service_polls(instances: DataFrame, entries: DataFrame) -> DataFrame:
    """Build instance timelines, collapsing two or more consecutive service polls into one entry.

    ``entries`` is the output of :func:`build_account_entries`. A run's length is computed from its
    first and last entry numbers, so the account-wide polls in between never fan out to instances.
    """
    running_aggs = {
        "own": ("sum", "if(subject = '', 0L, 1L)"),
        "run": ("sum", f"if({_IS_POLL}, 0L, 1L)"),
    }
    run_length = "max(position + own) - min(position + own) + 1"
    return (
        with_running_aggregates(
            _find_run_boundaries(instances, entries),
            INSTANCE_KEY,
            _SORT_COLUMNS,
            running_aggs,
        )
        .groupBy(*INSTANCE_KEY, "run", expr(f"{_IS_POLL} AS is_poll"))
        .agg(
            *named_aggregates(
                entry_number="min(position + own)",
                entry_type=f"if({run_length} > 1, 'service_poll_group', min(entry_type))",
                operation=f"if({run_length} > 1, ({run_length}) || ' AWS service polls', min(operation))",
                actor=f"if({run_length} > 1, 'AWS Services', min(actor))",
                event_time="min(event_time)",
                end_time=f"if({run_length} > 1, max(event_time), NULL)",
                event_count=run_length,
            )
        )
        .drop("run", "is_poll")
    )


def get_collapsed_polls(entries: DataFrame) -> DataFrame:
    """Return the individual polls in each collapsed group, with the group's entry number.

    ``entries`` is the output of :func:`build_timeline_entries`.
    """
    # Gaps and islands: consecutive polls share the same running count of non-poll entries.
    running_aggs = {
        "entry_number": ("sum", "1L"),
        "run": ("sum", f"if({_IS_POLL}, 0L, 1L)"),
    }
    polls = materialize(
        with_running_aggregates(
            entries, INSTANCE_KEY, _SORT_COLUMNS, running_aggs
        ).filter(_IS_POLL)
    )
    poll_groups = (
        polls.groupBy(*INSTANCE_KEY, "run")
        .agg(*named_aggregates(group_entry_number="min(entry_number)", size="count(*)"))
        .filter("size > 1")
    )
    output_columns = (
        "group_entry_number",
        "entry_number",
        "event_time",
        "operation",
        "actor",
        "is_failure",
    )
    return salted_join(polls, poll_groups, [*INSTANCE_KEY, "run"]).select(
        *INSTANCE_KEY, *output_columns
    )


def _find_run_boundaries(instances: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each instance's own entries plus account-wide entries that may start or end a run.

    ``position`` is the running count of account-wide entries.
    """
    instance_lookup = LookupTable.of(
        instances.selectExpr(*INSTANCE_KEY, "'/' || instance_id AS subject")
    )
    relevant_entries = instance_lookup.join(
        entries, ["account_id", "subject"], "left"
    ).filter("subject = '' OR instance_id IS NOT NULL")
    running_aggs = {
        "position": ("sum", "if(subject = '', 1L, 0L)"),
        "breaks": ("sum", f"if(subject = '' AND NOT ({_IS_POLL}), 1L, 0L)"),
    }
    numbered = materialize(
        with_running_aggregates(
            materialize(relevant_entries), ["account_id"], _SORT_COLUMNS, running_aggs
        )
    )
    instance_entries = numbered.filter("subject != ''")
    account_wide_entries = numbered.filter("subject = ''").drop("instance_id")

    account_boundaries = (
        account_wide_entries.groupBy("account_id", "breaks", expr(_IS_POLL))
        .agg(
            *named_aggregates(
                ends="array_distinct(array(min(position), max(position)))"
            )
        )
        .selectExpr("account_id", "explode(ends) AS position")
    )
    instance_boundaries = instance_lookup.narrowed("true", *INSTANCE_KEY).join(
        account_boundaries, ["account_id"]
    )
    adjacent_positions = instance_entries.selectExpr(
        *INSTANCE_KEY, "explode(array(position, position + 1)) AS position"
    )
    candidate_positions = instance_boundaries.unionByName(adjacent_positions).distinct()
    return materialize(
        union_all(
            [
                instance_entries,
                candidate_positions.join(
                    account_wide_entries, ["account_id", "position"]
                ),
            ]
        )
    )


def _is_visible(origins: Collection[str], read_only: bool) -> str:
    return is_in("origin", origins) + ("" if read_only else " AND NOT is_read_only")
