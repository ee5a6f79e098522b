"""Cross-cloud views built on the shared OCSF event classes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from watchfloor.functions.sql import named_aggregates, named
from watchfloor.functions.values import utc_date
from watchfloor.normalize import ocsf
from watchfloor.operators.rows import last_per_key, union_all
from watchfloor.sources.logs import arrival_sort_key


def daily_identity_activity(audit_dfs: Iterable[DataFrame]) -> DataFrame:
    """Count audited sign-ins, account changes, API calls and failures per identity and day."""
    identity_columns = ("provider", "account_id", "actor_name")
    date_projection = named(event_date=utc_date("event_time"))
    audit_events = union_all(
        df.selectExpr(
            *identity_columns, *date_projection, "class_uid", "status", "operation"
        )
        for df in audit_dfs
    )
    return audit_events.groupBy(*identity_columns, "event_date").agg(
        *named_aggregates(
            event_count="count(*)",
            authentications=f"count_if(class_uid = {ocsf.AUTHENTICATION})",
            account_changes=f"count_if(class_uid = {ocsf.ACCOUNT_CHANGE})",
            api_calls=f"count_if(class_uid = {ocsf.API_ACTIVITY})",
            failures="count_if(status = 'Failure')",
            operation_count="count(DISTINCT operation)",
        )
    )


def get_latest_findings(finding_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the latest version of each finding.

    Versions are ordered by event time so that a late-arriving export cannot replace a newer one.
    """
    columns = (
        "provider",
        "finding_uid",
        "account_id",
        "event_time",
        "severity_id",
        *named(
            arrival=arrival_sort_key("source_id", "landed_at"),
            severity=ocsf.SEVERITY_LABEL,
            title="title",
            resource_type="resources[0].type",
            is_closed=f"activity_id = {ocsf.FINDING_CLOSED}",
        ),
    )
    versions = union_all(df.selectExpr(*columns) for df in finding_dfs)
    return last_per_key(
        versions.filter("finding_uid IS NOT NULL"),
        ["provider", "finding_uid"],
        ["event_time", "arrival"],
        export_count="count(*)",
        peak_severity_id="max(severity_id)",
    ).drop("arrival")
