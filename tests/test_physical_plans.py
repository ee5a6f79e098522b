"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from watchfloor.detection.alerts import expire_orphans
from watchfloor.detection.matching import (
    build_indicator_index,
    match_flows,
    filter_recent_flows,
)
from watchfloor.functions.sql import between
from watchfloor.investigation.timeline import build_host_timeline
from watchfloor.normalize.cloud_logs import AWS_FLOWS, GCP_AUDIT
from watchfloor.plans.inputs import LandingInputs
from watchfloor.streaming.cloud_ingest import ingest_cloud_log


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def landed(spark, samples):
    return LandingInputs(spark, str(samples / "sf0.001"))


def test_silver_tables_share_single_file_scan(landed, plan_of):
    assert plan_of(landed.silver_rows()).count("FileScan") == 1


def test_filters_do_not_repeat_parsing(landed, plan_of):
    filtered_df = landed.flows(["aws"]).filter(
        "dst_port = 22 AND action = 'Denied' AND bytes > 0"
    )
    assert plan_of(filtered_df).count("split(") == 1
    failures_df = landed.events(GCP_AUDIT).filter(
        "status = 'Failure' AND class_uid = 3002"
    )
    assert plan_of(failures_df).count("from_json(") == 1
