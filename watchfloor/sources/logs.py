"""Readers and decoders for cloud log files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.sql import literal, named
from watchfloor.functions.values import json_matches_type, parse_json_object
from watchfloor.operators.rows import with_columns_evaluated_once
from watchfloor.sources.landing import LandingTable, create_file_stream_reader

# Source metadata for each record. Normalizers pass these columns through.
PROVENANCE_COLUMNS = ("source_id", "source_file", "landed_at", "is_readable")

# A file may contain one multiline JSON object or several objects. This never matches inside one.
_JSON_OBJECT_SEPARATOR_PATTERN = r"(?<=\})\s*\n(?=\{)"


@dataclass(frozen=True)
class LogFormat:
    """The delivery format of a log type.

    Logs are read as ``PROVENANCE_COLUMNS``, the original ``text`` and, for JSON, the decoded
    ``record``.

    Attributes:
        landing_table: The name of the landing table.
        record_type: The schema of one JSON record, or None for plain text.
        envelope: The keys that may hold a file's array of records; empty for line-delimited logs.
        suffix: The required file suffix. Other files are ignored.
        cloud: The ``cloud`` value to filter on when several clouds share a landing table.
        decoded_column: The landing table column that holds decoded records instead of text. With
            an envelope, ``record`` is then an array of all the records in the file.
    """

    landing_table: str
    record_type: str | None = None
    envelope: tuple[str, ...] = ()
    suffix: str = ""
    cloud: str | None = None
    decoded_column: str | None = None

    def read(self, spark: SparkSession, table: LandingTable) -> DataFrame:
        """Read all records from a landing table, including malformed ones."""
        return self._from_landing(table.read(spark, self._landing_schema()))

    def stream(self, spark: SparkSession, table: LandingTable) -> DataFrame:
        """Stream records from a landing table, including malformed ones."""
        return self._from_landing(table.stream(spark, self._landing_schema()))

    def stream_files(self, spark: SparkSession, path_glob: str) -> DataFrame:
        """Stream text from raw files, to be decoded by :meth:`decode_files`."""
        files_df = create_file_stream_reader(spark).text(
            path_glob,
            wholetext=bool(self.envelope),
            pathGlobFilter=f"*{self.suffix}",
            recursiveFileLookup=True,
        )
        split_objects_expr = (
            f"explode(split(value, {literal(_JSON_OBJECT_SEPARATOR_PATTERN)}))"
        )
        return files_df.selectExpr(
            *named(
                source_file="_metadata.file_path",
                landed_at="_metadata.file_modification_time",
                text=split_objects_expr if self.envelope else "value",
            )
        )

    def decode_files(self, text_df: DataFrame, batch_name: str) -> DataFrame:
        """Decode one micro-batch from :meth:`stream_files`, keeping malformed records.

        IDs are assigned by row position, from an offset derived from the batch name, so duplicate
        lines get distinct IDs and IDs increase within a file. They are negative so that
        :func:`arrival_sort_key` can identify rows from raw files.
        """
        id_offset = (
            f"{-(2**63)}L + shiftrightunsigned(xxhash64({literal(batch_name)}), 2)"
        )
        id_exprs = named(source_id=f"{id_offset} + monotonically_increasing_id()")
        return self._decode(text_df.selectExpr("*", *id_exprs))

    @property
    def _landing_columns(self) -> tuple[str, str]:
        """The names of the landing table's ID and payload columns."""
        id_column, text_column = (
            ("file_id", "body") if self.envelope else ("line_id", "line")
        )
        return id_column, self.decoded_column or text_column

    def _landing_schema(self) -> str:
        id_column, payload_column = self._landing_columns
        decoded_type = (
            f"array<{self.record_type}>" if self.envelope else self.record_type
        )
        return (
            f"{id_column} bigint, cloud string, source_file string, landed_at timestamp,"
            f" {payload_column} {decoded_type if self.decoded_column else 'string'}"
        )

    def _from_landing(self, df: DataFrame) -> DataFrame:
        id_column, payload_column = self._landing_columns
        if self.suffix:
            df = df.filter(f"endswith(source_file, {literal(self.suffix)})")
        if self.cloud:
            df = df.filter(f"cloud = {literal(self.cloud)}")
        provenance_exprs = (f"{id_column} AS source_id", "source_file", "landed_at")
        if self.decoded_column:
            decoded_exprs = named(
                record=payload_column,
                text=f"to_json({payload_column})",
                is_readable="true",
            )
            return df.selectExpr(*provenance_exprs, *decoded_exprs)
        return self._decode(
            df.selectExpr(*provenance_exprs, f"{payload_column} AS text")
        )

    def _decode(self, text_df: DataFrame) -> DataFrame:
        if self.record_type is None:
            return text_df.selectExpr("*", "true AS is_readable")
        if self.envelope and self.decoded_column:
            return _parse_whole_files(text_df, self.envelope, self.record_type)
        record_expr = parse_json_object("text", self.record_type)
        if self.envelope:
            return with_columns_evaluated_once(
                explode_envelope(text_df, self.envelope), record=record_expr
            )
        return with_columns_evaluated_once(text_df, record=record_expr).selectExpr(
            "*", "record IS NOT NULL AS is_readable"
        )


def arrival_sort_key(source_id: str, landed_at: str) -> str:
    """Build a sort key for arrival order, which raw file IDs reflect only within a single file."""
    return f"struct(if({source_id} < 0, {landed_at}, NULL), {source_id})"


def explode_envelope(files_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Explode each file into one row per event, with its ``text`` and its position ``seq``.

    A file with no array under any of ``keys`` is one event. A malformed file is kept as one row.
    """
    return (
        _parse_envelope(files_df, keys)
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "posexplode(coalesce(events, array(text))) AS (position, text)",
        )
        .selectExpr(*PROVENANCE_COLUMNS, "position + 1 AS seq", "text")
    )


def _parse_whole_files(
    files_df: DataFrame, keys: tuple[str, ...], record_type: str
) -> DataFrame:
    """Return one row per file with its record array, plus an unreadable row per malformed record.

    A record that only partially matches the schema appears in both.
    """
    records_expr = (
        f"transform(events, event -> {parse_json_object('event', record_type)})"
    )
    parsed_expr = f"filter({records_expr}, (parsed, at) -> parsed IS NOT NULL OR events[at] IS NULL)"
    malformed_expr = (
        f"filter(events, event -> NOT ({json_matches_type('event', record_type)}))"
    )
    return (
        with_columns_evaluated_once(
            _parse_envelope(files_df, keys),
            good=parsed_expr,
            bad=f"coalesce({malformed_expr}, array())",
        )
        .selectExpr("*", "posexplode(array(text) || bad) AS (position, part)")
        .selectExpr(
            "source_id",
            "source_file",
            "landed_at",
            "part AS text",
            *named(
                is_readable="position = 0 AND good IS NOT NULL",
                record="if(position = 0, good, NULL)",
            ),
        )
    )


def _parse_envelope(files_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add ``is_readable`` and ``events``, the JSON strings in the first array under ``keys``."""

    def build_envelope_schema(field_names: list[str] | tuple[str, ...]) -> str:
        return f"struct<{', '.join(f'{key}: array<string>' for key in field_names)}>"

    # JSON keys may differ only in case, but column names cannot; the cast renames them by position.
    aliases = [f"slot{position}" for position in range(len(keys))]
    envelope_expr = f"cast({parse_json_object('text', build_envelope_schema(keys))} AS {build_envelope_schema(aliases)})"
    events_expr = f"coalesce({', '.join(f'envelope.{alias}' for alias in aliases)})"
    return with_columns_evaluated_once(files_df, envelope=envelope_expr).selectExpr(
        "* EXCEPT (envelope)",
        "envelope IS NOT NULL AS is_readable",
        f"{events_expr} AS events",
    )
