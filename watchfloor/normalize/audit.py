"""Normalize AWS, Azure and GCP API audit logs into flat ``ocsf.AUDIT`` events."""

from pyspark.sql import DataFrame

from watchfloor.functions.sql import literal, map_of, named, case_of
from watchfloor.functions.text import (
    extract_first_match,
    classify,
    matches,
    path_segment,
)
from watchfloor.functions.values import parse_iso_timestamp, parse_integer
from watchfloor.normalize import ocsf
from watchfloor.sources.logs import PROVENANCE_COLUMNS

# Per-provider patterns for sign-in operations and for account or permission changes.
_AWS_SIGN_IN_PATTERN = r"""(?x)\A(?:
    ConsoleLogin | CheckMfa | SwitchRole
    | AssumeRole(?:WithSAML|WithWebIdentity)?
    | Get(?:Session|Federation)Token
)\z"""
_AWS_ACCOUNT_CHANGE_PATTERN = r"""(?x)\A(?:
    (?:Create|Delete|Update)(?:User|LoginProfile|AccessKey|Role|Group)
    | (?:Create|Delete)
      (?:ServiceSpecificCredential|InstanceProfile|Policy|PolicyVersion|ServiceLinkedRole)
    | (?:Attach|Detach|Put|Delete)(?:User|Role|Group)Policy
    | (?:Enable|Deactivate|Resync)MFADevice
    | UpdateAssumeRolePolicy | AddRoleToInstanceProfile | RemoveRoleFromInstanceProfile
    | AddUserToGroup | RemoveUserFromGroup
)\z"""
_AZURE_SIGN_IN_PATTERN = r"(?i)sign"
_AZURE_SIGN_IN_LOG_PATTERN = (
    r"\A(?:NonInteractiveUser|ServicePrincipal|ManagedIdentity)?SignInLogs\z"
)
_AZURE_ACCOUNT_CHANGE_PATTERN = (
    r"(?i)\AMicrosoft\.Authorization/(?:roleDefinitions|elevateAccess)/"
)
_GCP_SIGN_IN_PATTERN = r"""(?x)
    LoginProfile | google\.login\.LoginService | google\.cloud\.identitytoolkit
    | Generate(?:Access|Id)Token | Sign(?:Jwt|Blob)"""
_GCP_ACCOUNT_CHANGE_PATTERN = r"""(?x)
    SetIamPolicy | google\.iam\.admin\.v1\.(?:Create|Update|Delete|Undelete)Role
    | (?:Create|Delete|Update|Disable|Enable)ServiceAccount | UploadServiceAccountKey"""

# Map each provider's verbs, log levels and results to OCSF ids. The first matching pattern wins.
_AZURE_ACTIVITIES = {
    r"(?i)\Awrite\z": ocsf.CREATE,
    r"(?i)\Aread\z": ocsf.READ,
    r"(?i)\Aaction\z": ocsf.UPDATE,
    r"(?i)\Adelete\z": ocsf.DELETE,
}
_AZURE_SEVERITIES = {
    r"(?i)\Ainformational\z": ocsf.INFORMATIONAL,
    r"(?i)\Awarning\z": ocsf.MEDIUM,
    r"(?i)\Aerror\z": ocsf.HIGH,
    r"(?i)\Acritical\z": ocsf.CRITICAL,
}
_AZURE_RESULTS = {
    r"(?i)\A(?:success|start|accept)\z": ocsf.SUCCESS,
    r"(?i)\Afailure\z": ocsf.FAILURE,
}
_GCP_ACTIVITIES = {
    r"(?i)insert|create": ocsf.CREATE,
    r"(?i)get|list": ocsf.READ,
    r"(?i)update|patch|set": ocsf.UPDATE,
    r"(?i)delete|remove": ocsf.DELETE,
}
_GCP_SEVERITIES = {
    r"(?i)\A(?:debug|info|notice)\z": ocsf.INFORMATIONAL,
    r"(?i)\Awarning\z": ocsf.MEDIUM,
    r"(?i)\Aerror\z": ocsf.HIGH,
    r"(?i)\A(?:critical|alert)\z": ocsf.CRITICAL,
    r"(?i)\Aemergency\z": ocsf.FATAL,
}


def aws_audit_events(records: DataFrame) -> DataFrame:
    """Normalize AWS CloudTrail records. Calls made by a service have a source domain, not an IP."""
    is_ipv4 = matches("record.sourceIPAddress", r"\A\d+\.\d+\.\d+\.\d+\z")
    return records.selectExpr(
        *PROVENANCE_COLUMNS,
        "seq",
        *named(
            provider="'AWS'",
            product="'CloudTrail'",
            log_name="record.eventCategory",
            account_id="record.recipientAccountId",
            region="record.awsRegion",
            event_uid="record.eventID",
            event_time=parse_iso_timestamp("record.eventTime"),
            operation="record.eventName",
            service="record.eventSource",
            class_uid=_event_class(
                matches("record.eventName", _AWS_SIGN_IN_PATTERN),
                matches("record.eventName", _AWS_ACCOUNT_CHANGE_PATTERN),
            ),
            activity_id=f"""CASE record.readOnly WHEN true THEN {ocsf.READ}
                            WHEN false THEN {ocsf.CREATE} ELSE {ocsf.UNKNOWN} END""",
            severity_id=literal(ocsf.INFORMATIONAL),
            status_id=f"if(record.errorCode IS NULL, {ocsf.SUCCESS}, {ocsf.FAILURE})",
            status="if(record.errorCode IS NULL, 'Success', 'Failure')",
            status_code="record.errorCode",
            status_detail="record.errorMessage",
            actor_name="coalesce(record.userIdentity.userName, record.userIdentity.principalId)",
            actor_uid="record.userIdentity.arn",
            actor_type="record.userIdentity.type",
            actor_account_id="record.userIdentity.accountId",
            credential_uid="record.userIdentity.principalId",
            session_issuer="record.userIdentity.sessionContext.sessionIssuer.arn",
            src_ip=f"if({is_ipv4}, record.sourceIPAddress, NULL)",
            src_domain=f"if({is_ipv4}, NULL, record.sourceIPAddress)",
            user_agent="record.userAgent",
            unmapped=map_of(
                request_parameters="record.requestParameters",
                response_elements="record.responseElements",
                event_type="record.eventType",
                event_category="record.eventCategory",
                management_event="record.managementEvent",
            ),
            raw_data="text",
        ),
    )


def azure_activity_events(records: DataFrame) -> DataFrame:
    """Normalize Azure activity logs, parsing the subscription and resource from the resource id."""
    is_sign_in = (
        f"{matches('record.operationName', _AZURE_SIGN_IN_PATTERN)}"
        f" OR {matches('record.category', _AZURE_SIGN_IN_LOG_PATTERN)}"
    )
    is_account_change = matches("record.operationName", _AZURE_ACCOUNT_CHANGE_PATTERN)
    resource_location = "get_json_object(record.properties, '$.resourceLocation')"
    verb = "substring_index(record.operationName, '/', -1)"
    status_id = classify("record.resultType", _AZURE_RESULTS, ocsf.UNKNOWN)
    status_labels = {ocsf.SUCCESS: "'Success'", ocsf.FAILURE: "'Failure'"}
    # /subscriptions/<id>/resourceGroups/<group>/providers/<namespace>/<type>/<name>
    subscription, group, namespace, resource_type, name = (
        path_segment("record.resourceId", position) for position in (3, 5, 7, 8, 9)
    )
    return records.selectExpr(
        *PROVENANCE_COLUMNS,
        "seq",
        *named(
            provider="'Azure'",
            product="'Activity Log'",
            log_name="record.category",
            account_id=f"coalesce({subscription}, 'unknown')",
            region=f"coalesce(record.location, {resource_location}, 'global')",
            event_uid="record.eventDataId",
            event_time=parse_iso_timestamp("record.time", "record.eventTimestamp"),
            operation="record.operationName",
            service="record.category",
            class_uid=_event_class(is_sign_in, is_account_change),
            activity_id=classify(verb, _AZURE_ACTIVITIES, ocsf.UNKNOWN),
            severity_id=classify("record.level", _AZURE_SEVERITIES, ocsf.UNKNOWN),
            status_id=status_id,
            status=case_of(status_id, status_labels, "record.resultType"),
            status_code="record.resultSignature",
            status_detail="record.resultType",
            actor_name=f"coalesce(record.caller, {_extract_claim('name')}, record.callerIpAddress)",
            actor_uid=f"coalesce(record.caller, {_extract_claim('objectidentifier')})",
            actor_type="if(contains(record.caller, '@'), 'User', 'ServicePrincipal')",
            src_ip="record.callerIpAddress",
            resource_uid="record.resourceId",
            resource_account_id=subscription,
            resource_group=group,
            resource_namespace=namespace,
            resource_type=resource_type,
            resource_name=name,
            unmapped=map_of(
                properties="record.properties", correlation_id="record.correlationId"
            ),
            raw_data="text",
        ),
    )


def gcp_audit_events(records: DataFrame) -> DataFrame:
    """Normalize GCP audit log entries. A missing status code is treated as success."""
    payload = "record.protoPayload"
    labels = "record.resource.labels"
    method = f"{payload}.methodName"
    resource = f"{payload}.resourceName"
    verb = f"substring_index({method}, '.', -1)"
    principal = f"{payload}.authenticationInfo.principalEmail"
    succeeded = f"coalesce({parse_integer(f'{payload}.status.code', 'bigint')}, 0) = 0"
    return records.selectExpr(
        *PROVENANCE_COLUMNS,
        *named(
            provider="'GCP'",
            product="'Cloud Audit Logs'",
            log_name="record.logName",
            account_id=f"coalesce({labels}.project_id, 'unknown')",
            region=f"coalesce({labels}.location, {labels}.zone, 'global')",
            event_uid="record.insertId",
            event_time=parse_iso_timestamp(
                "record.timestamp", "record.receiveTimestamp"
            ),
            operation=f"coalesce({method}, '')",
            service=f"{payload}.serviceName",
            class_uid=_event_class(
                matches(method, _GCP_SIGN_IN_PATTERN),
                matches(method, _GCP_ACCOUNT_CHANGE_PATTERN),
            ),
            activity_id=classify(verb, _GCP_ACTIVITIES, ocsf.UNKNOWN),
            severity_id=classify("record.severity", _GCP_SEVERITIES, ocsf.UNKNOWN),
            status_id=f"if({succeeded}, {ocsf.SUCCESS}, {ocsf.FAILURE})",
            status=f"if({succeeded}, 'Success', 'Failure')",
            status_code=f"{payload}.status.code",
            status_detail=f"{payload}.status.message",
            actor_name=principal,
            actor_uid=principal,
            actor_type=f"if(contains({principal}, 'gserviceaccount.'), 'ServiceAccount', 'User')",
            resource_uid=resource,
            resource_namespace=extract_first_match(resource, r"\A//([^/]+)"),
            resource_account_id=extract_first_match(
                resource, r"(?<![^/])projects/([^/]+)"
            ),
            resource_type=path_segment(resource, -2),
            resource_name=path_segment(resource, -1),
            unmapped=map_of(
                request=f"{payload}.request",
                response=f"{payload}.response",
                resource_type="record.resource.type",
                authorization_info=f"{payload}.authorizationInfo",
            ),
            raw_data="text",
        ),
    )


def _event_class(is_sign_in: str, is_account_change: str) -> str:
    return f"""CASE WHEN {is_sign_in} THEN {ocsf.AUTHENTICATION}
                    WHEN {is_account_change} THEN {ocsf.ACCOUNT_CHANGE}
                    ELSE {ocsf.API_ACTIVITY} END"""


def _extract_claim(name: str) -> str:
    """Look up an identity claim by key suffix, as the key is a URL whose host varies by issuer."""
    suffix = literal(f"/identity/claims/{name}")
    claims = "map_entries(record.identity.claims)"
    return f"get(filter({claims}, claim -> endswith(claim.key, {suffix})), 0).value"
