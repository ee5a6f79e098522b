"""Tests for raw cloud log ingestion. The corrupt files are synthetic test data."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from watchfloor.catalog import Catalog
from watchfloor.detection.cloud_activity import get_latest_findings
from watchfloor.normalize import cloud_logs
from watchfloor.sources import formats
from watchfloor.streaming import evolving
from watchfloor.streaming.cloud_ingest import ingest_cloud_log


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def ingest(catalog, checkpoint, inbox):
    """Return a function that runs the job with a fresh ``Catalog``, as a scheduler would."""

    def run(log, *source_dirs):
        target = Catalog(catalog.spark, catalog.root)[log.name]
        return ingest_cloud_log(
            log, map(str, source_dirs or [inbox]), checkpoint, target
        )

    return run


def test_unreadable_file_fails_ingestion(ingest, inbox, catalog):
    inbox.mkdir()
    (inbox / "broken.log.gz").write_text("not gzip")
    with pytest.raises(StreamingQueryException):
        ingest(cloud_logs.AWS_FLOWS)
    assert not catalog["aws_flows"].exists()


class TestEvolvingTable:
    @pytest.fixture
    def ingest(self, catalog, checkpoint, inbox):
        def run():
            table = Catalog(catalog.spark, catalog.root)["gcp_assets_evolving"]
            evolving.ingest_with_schema_evolution(
                formats.GCP_ASSETS, [str(inbox)], checkpoint, table
            )
            return table.read()

        return run

    @pytest.mark.parametrize(
        "field", ["plain_1", "Name", "a b", "_41_", "__x", "raw_data", "", "接続"]
    )
    def test_column_name_encoding_round_trips(self, field):
        assert evolving.decode_column_name(evolving.encode_column_name(field)) == field
