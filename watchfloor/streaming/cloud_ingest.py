"""Ingestion of cloud logs into bronze tables and configuration files into the change history."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from watchfloor.catalog import Catalog
from watchfloor.normalize.cloud_logs import AWS_CONFIG, CloudLog
from watchfloor.normalize.resources import config_changes
from watchfloor.sources.landing import LandingTable, Source, group_sources_by_stream
from watchfloor.sources.logs import LogFormat
from watchfloor.storage.table import Batch, Table, Written
from watchfloor.streaming.runner import (
    StreamingJob,
    process_available_data,
    source_checkpoint_path,
)


def ingest_cloud_log(
    log: CloudLog, sources: Iterable[Source], checkpoint_dir: str, target: Table
) -> Written:
    """Append new files of one log type, from any number of accounts, to ``target``.

    Missing or empty sources are skipped. Malformed files and lines are counted and quarantined in
    the same pass; ``target.read_set_aside()`` returns their raw text and provenance.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> Written:
        return target.append(batch_df, batch, set_aside="NOT is_readable")

    return ingest_records(
        log.format, sources, checkpoint_dir, target, log.bronze_rows, write_batch
    )


def ingest_records(
    log_format: LogFormat,
    sources: Iterable[Source],
    checkpoint_dir: str,
    target: Table,
    transform: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, Batch], Written],
) -> Written:
    """Apply ``transform`` to records new to ``target`` and pass each batch to ``write_batch``."""

    def write_file_batch(text_df: DataFrame, batch: Batch) -> Written:
        return write_batch(
            transform(log_format.decode_files(text_df, str(batch))), batch
        )

    def build_job(stream_name: str, source: Source) -> StreamingJob:
        checkpoint_path = source_checkpoint_path(
            checkpoint_dir, target.name, stream_name
        )
        if isinstance(source, LandingTable):
            return StreamingJob(
                transform(log_format.stream(target.spark, source)),
                checkpoint_path,
                write_batch,
            )
        return StreamingJob(
            log_format.stream_files(target.spark, source),
            checkpoint_path,
            write_file_batch,
        )

    return process_available_data(
        *(
            build_job(*stream)
            for stream in group_sources_by_stream(target.spark, sources).items()
        )
    )


def append_config_changes(checkpoint_dir: str, catalog: Catalog) -> Written:
    """Append items from newly ingested configuration files to the change history."""
    changes_df = config_changes(catalog[AWS_CONFIG.name].stream())
    return process_available_data(
        StreamingJob(
            changes_df,
            f"{checkpoint_dir}/config_changes",
            catalog["config_changes"].append,
        )
    )
