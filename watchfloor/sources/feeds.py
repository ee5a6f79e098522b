"""Reader and schemas for downloaded threat feeds and analyst actions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.sql import literal, named
from watchfloor.sources.landing import LandingTable, Source

FEED_LANDING_TABLE = "feed_lines"
FEED_LINE_SCHEMA = "line_id bigint, feed_name string, source_file string, fetched_at timestamp, line string"

ACTION_LANDING_TABLE = "analyst_actions"
ACTION_SCHEMA = """
    action_id bigint, acted_at timestamp, analyst string, instance_uid string,
    observable_value string, detection_source string, new_status string"""


def read_feed(
    spark: SparkSession, feed_name: str, source: Source, now: datetime
) -> DataFrame:
    """Read the lines of a feed, with a ``line_id`` that increases within each file.

    A directory is treated as a single fetch at ``now``. A landing table yields all stored fetches.
    """
    if isinstance(source, LandingTable):
        return source.read(spark, FEED_LINE_SCHEMA).filter(
            f"feed_name = {literal(feed_name)}"
        )
    # A split has no more lines than bytes, so byte offset + row number is unique within a file.
    lines = spark.read.text(source, recursiveFileLookup=True).selectExpr(
        *named(
            source_file="_metadata.file_path",
            split_offset="_metadata.file_block_start",
            read_order="monotonically_increasing_id()",
            line="value",
        )
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY source_file, split_offset ORDER BY read_order)"
    )
    return lines.selectExpr(
        *named(
            line_id=f"split_offset + {row_number_expr}", feed_name=literal(feed_name)
        ),
        "source_file",
        f"{literal(now)} AS fetched_at",
        "line",
    )
