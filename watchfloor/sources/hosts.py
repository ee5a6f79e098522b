"""Batch and streaming readers for host agent events."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.sql import named, struct_of
from watchfloor.functions.values import parse_json_object
from watchfloor.operators.rows import with_columns_evaluated_once
from watchfloor.sources.landing import LandingTable, Source, create_file_stream_reader

HOST_LANDING_TABLE = "host_events"

# Maps each host event column to its agent JSON key and data type.
_AGENT_FIELDS = {
    "hostname": ("host", "string"),
    "event_epoch": ("_time", "double"),
    "raw_text": ("_raw", "string"),
    "source_name": ("source", "string"),
    "source_type": ("source_type", "string"),
    "user_name": ("user", "string"),
    "audit_type": ("audit_type", "string"),
    "win_event_type": ("win_event_type", "string"),
    "cloud": ("cloud", "string"),
}
AGENT_KEYS = {column: key for column, (key, _) in _AGENT_FIELDS.items()}
AGENT_SCHEMA = ", ".join(
    f"`{key}` {data_type}" for key, data_type in _AGENT_FIELDS.values()
)
HOST_LANDING_SCHEMA = ", ".join(
    [
        *(f"{column} {data_type}" for column, (_, data_type) in _AGENT_FIELDS.items()),
        "landed_at timestamp",
    ]
)
UNREADABLE_LINE_SCHEMA = "source_file string, ingested_at timestamp, raw_data string"


def read_host_events(spark: SparkSession, table: LandingTable) -> DataFrame:
    """Read a landing table's events, adding ``source_file`` and the agent JSON as ``raw_data``."""
    return _from_landing(table.read(spark, HOST_LANDING_SCHEMA))


def stream_host_events(spark: SparkSession, source: Source) -> DataFrame:
    """Stream host events from a landing table or directory.

    A directory contains JSON Lines files, directly or under ``source_type=<type>/dt=<date>``.
    ``is_readable`` is false for lines that are not a single JSON object. Blank lines are skipped.
    """
    if isinstance(source, LandingTable):
        return _from_landing(source.stream(spark, HOST_LANDING_SCHEMA))
    lines = create_file_stream_reader(spark).text(source).filter("trim(value) != ''")
    metadata_columns = named(
        landed_at="_metadata.file_modification_time", source_file="_metadata.file_path"
    )
    fields = {
        column: column if column in lines.columns else f"event.`{key}`"
        for column, key in AGENT_KEYS.items()
    }
    decoded = with_columns_evaluated_once(
        lines.selectExpr("*", *metadata_columns),
        event=parse_json_object("value", f"struct<{AGENT_SCHEMA}>"),
    )
    columns = named(**fields, raw_data="value", is_readable="event IS NOT NULL")
    return decoded.selectExpr(*columns, "landed_at", "source_file")


def _from_landing(events: DataFrame) -> DataFrame:
    raw_event_struct = struct_of(**{key: column for column, key in AGENT_KEYS.items()})
    return events.selectExpr(
        "*",
        *named(
            source_file="_metadata.file_path", raw_data=f"to_json({raw_event_struct})"
        ),
        "true AS is_readable",
    )
