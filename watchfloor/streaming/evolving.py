"""JSON Lines ingestion with schema evolution: each new source field adds a table column."""

import re
from collections.abc import Collection, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from watchfloor.functions.sql import literal, named_aggregates, named, is_in
from watchfloor.sources.landing import Source
from watchfloor.sources.logs import LogFormat
from watchfloor.storage.table import Batch, Table, Written
from watchfloor.streaming.cloud_ingest import ingest_records

_RESERVED_COLUMNS = (
    "source_id",
    "source_file",
    "ingested_at",
    "field_names",
    "raw_data",
    "is_readable",
)


def ingest_with_schema_evolution(
    log_format: LogFormat, sources: Iterable[Source], checkpoint_dir: str, target: Table
) -> Written:
    """Append new JSON lines, storing each top-level field as a string column.

    A batch that introduces a field is written with the evolved schema, and existing rows read the
    new column as null. The schema is stored with the table, so it persists across restarts.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> Written:
        fields_df = (
            batch_df.selectExpr("explode_outer(field_names) AS name")
            .distinct()
            .dropna()
        )
        batch_columns = {encode_column_name(name) for (name,) in fields_df.collect()}
        existing_columns = [
            name for name in target.read().columns if name not in _RESERVED_COLUMNS
        ]
        new_columns = sorted(batch_columns.difference(existing_columns))
        if new_columns:
            target.add_columns(", ".join(f"`{name}` string" for name in new_columns))
        column_exprs = {
            name: f"record[{literal(decode_column_name(name))}]"
            for name in (*existing_columns, *new_columns)
        }
        output_df = batch_df.selectExpr(*_RESERVED_COLUMNS, *named(**column_exprs))
        return target.append(output_df, batch, set_aside="NOT is_readable")

    def add_metadata_columns(records_df: DataFrame) -> DataFrame:
        non_null_keys_expr = "array_distinct(map_keys(map_filter(record, (key, value) -> value IS NOT NULL)))"
        return records_df.selectExpr(
            "*",
            *named(
                ingested_at="landed_at", field_names=non_null_keys_expr, raw_data="text"
            ),
        )

    map_format = replace(log_format, record_type="map<string, string>")
    return ingest_records(
        map_format, sources, checkpoint_dir, target, add_metadata_columns, write_batch
    )


def encode_column_name(field_name: str) -> str:
    """Encode a JSON key as a column name, leaving unreserved lowercase identifiers unchanged.

    Unlike JSON keys, column names are case-insensitive and cannot contain certain characters.
    """
    if (
        re.fullmatch("[a-z][a-z0-9_]*", field_name)
        and field_name not in _RESERVED_COLUMNS
    ):
        return field_name
    return "__" + re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", field_name)


def decode_column_name(column_name: str) -> str:
    """Recover the original JSON key; the inverse of :func:`encode_column_name`."""
    if not column_name.startswith("__"):
        return column_name
    return re.sub(
        "_([0-9a-f]+)_", lambda match: chr(int(match[1], 16)), column_name[2:]
    )


def summarize_field_history(
    df: DataFrame, declared_fields: Collection[str]
) -> DataFrame:
    """Return row counts and first and last arrival times for each field of an evolving table."""
    total_count = df.agg(count("*")).scalar()
    return (
        df.selectExpr("explode(field_names) AS field_name", "ingested_at")
        .groupBy("field_name")
        .agg(
            *named_aggregates(
                is_new=f"NOT {is_in('field_name', declared_fields)}",
                line_count="count(*)",
                first_landed_at="min(ingested_at)",
                last_landed_at="max(ingested_at)",
            )
        )
        .withColumn("missing_count", total_count - col("line_count"))
        .select(
            "field_name",
            "is_new",
            "line_count",
            "missing_count",
            "first_landed_at",
            "last_landed_at",
        )
    )
