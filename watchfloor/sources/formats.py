"""Cloud log formats and schemas. Free-form fields are declared as JSON strings."""

from watchfloor.sources.logs import LogFormat

AWS_AUDIT = LogFormat(
    landing_table="aws_audit_files",
    envelope=("Records",),
    record_type="""struct<
        eventID: string, eventTime: string, eventSource: string, eventName: string,
        eventType: string, eventCategory: string, awsRegion: string, sourceIPAddress: string,
        userAgent: string, errorCode: string, errorMessage: string, recipientAccountId: string,
        readOnly: boolean, managementEvent: string,
        userIdentity: struct<
            type: string, arn: string, principalId: string, accountId: string, userName: string,
            sessionContext: struct<sessionIssuer: struct<arn: string>>>,
        requestParameters: string, responseElements: string>""",
)

AWS_FLOWS = LogFormat(landing_table="aws_flow_lines")

AWS_FINDINGS = LogFormat(
    landing_table="finding_lines",
    cloud="aws",
    suffix=".jsonl.gz",
    record_type="""struct<
        id: string, type: string, title: string, description: string, accountId: string,
        region: string, createdAt: string, updatedAt: string, severity: double, resource: string,
        service: struct<
            serviceName: string, detectorId: string, count: string, action: string,
            evidence: string>>""",
)

AWS_CONFIG = LogFormat(
    landing_table="aws_config_files",
    decoded_column="configuration_items",
    envelope=("configurationItems",),
    suffix=".json.gz",
    record_type="""struct<
        resourceType: string, resourceId: string, ARN: string, resourceName: string,
        awsAccountId: string, awsRegion: string, availabilityZone: string,
        configurationItemCaptureTime: string, configurationItemStatus: string,
        configuration: string, supplementaryConfiguration: string, tags: string,
        resourceCreationTime: string, configurationItemVersion: string,
        configurationStateId: bigint,
        relationships: array<struct<
            resourceType: string, resourceId: string, resourceName: string, name: string>>>""",
)

AZURE_ACTIVITY = LogFormat(
    landing_table="azure_activity_files",
    envelope=("records", "Records"),
    record_type="""struct<
        time: string, eventTimestamp: string, operationName: string, category: string,
        level: string, resultType: string, resultSignature: string, resourceId: string,
        caller: string, callerIpAddress: string, location: string, correlationId: string,
        eventDataId: string, properties: string, identity: struct<claims: map<string, string>>>""",
)

AZURE_FLOWS = LogFormat(
    landing_table="azure_flow_files",
    decoded_column="records",
    envelope=("records", "Records"),
    record_type="""struct<
        time: string, targetResourceID: string, macAddress: string,
        flowRecords: struct<flows: array<struct<
            aclID: string,
            flowGroups: array<struct<rule: string, flowTuples: array<string>>>>>>>""",
)

GCP_AUDIT = LogFormat(
    landing_table="gcp_audit_lines",
    record_type="""struct<
        insertId: string, timestamp: string, receiveTimestamp: string, severity: string,
        logName: string,
        resource: struct<
            type: string, labels: struct<project_id: string, location: string, zone: string>>,
        protoPayload: struct<
            methodName: string, serviceName: string, resourceName: string,
            status: struct<code: string, message: string>,
            authenticationInfo: struct<principalEmail: string>,
            authorizationInfo: string, request: string, response: string>>""",
)

GCP_FLOWS = LogFormat(
    landing_table="gcp_flow_entries",
    decoded_column="entry",
    record_type="""struct<
        insertId: string, timestamp: string, receiveTimestamp: string, logName: string,
        resource: struct<
            labels: struct<project_id: string, location: string, subnetwork_name: string>>,
        jsonPayload: struct<
            bytes_sent: string, packets_sent: string, reporter: string, rtt_msec: string,
            connection: struct<
                src_ip: string, dest_ip: string, src_port: int, dest_port: int, protocol: int>,
            src_instance: struct<vm_name: string, zone: string>,
            dest_instance: struct<vm_name: string, zone: string>,
            src_vpc: string, dest_vpc: string>>""",
)

GCP_FINDINGS = LogFormat(
    landing_table="finding_lines",
    cloud="gcp",
    record_type="""struct<
        finding: struct<
            name: string, parent: string, category: string, description: string,
            resourceName: string, state: string, severity: string, eventTime: string,
            createTime: string, findingClass: string, mute: string, muteUpdateTime: string,
            externalUri: string, sourceProperties: string>,
        resource: struct<
            project: string, projectDisplayName: string, type: string, location: string>>""",
)

GCP_ASSETS = LogFormat(
    landing_table="gcp_asset_lines",
    record_type="""struct<
        name: string, asset_type: string, resource: string, iam_policy: string,
        ancestors: array<string>, update_time: string>""",
)
