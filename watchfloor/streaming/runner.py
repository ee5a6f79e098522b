"""Helpers for running streaming queries until all available data is processed."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchfloor.sources.landing import Source
from watchfloor.storage.table import Batch, Written

_MAX_CONCURRENT_STREAMS = 8


class StreamingJob(NamedTuple):
    """A streaming DataFrame, its dedicated checkpoint directory, and its micro-batch writer.

    Spark replays a batch after a failure, so ``write`` must pass the ``Batch`` to the table to
    keep writes idempotent.
    """

    rows: DataFrame
    checkpoint: str
    write: Callable[[DataFrame, Batch], Written]


def source_checkpoint_path(
    checkpoint_dir: str, target_name: str, source: Source
) -> str:
    """Return a checkpoint path per target and source, so that sources can be added at any time."""
    return f"{checkpoint_dir}/{target_name}/{sha256(str(source).encode()).hexdigest()[:16]}"


def process_available_data(*jobs: StreamingJob) -> Written:
    """Run the jobs on all new data and return the total written and quarantined row counts."""
    results: list[Written] = []

    def build_writer(job: StreamingJob) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is checkpointed: it survives restarts but changes with a new checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            results.append(job.write(batch_df, Batch(query_id, batch_id)))

        return job.rows.writeStream.foreachBatch(write_batch).options(
            checkpointLocation=job.checkpoint
        )

    _run_available_now(map(build_writer, jobs))
    return Written(
        sum(result.rows for result in results),
        sum(result.set_aside for result in results),
    )


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run a Spark job concurrently for a few independent ``items`` and return the results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STREAMS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _run_available_now(writers: Iterable[DataStreamWriter]) -> None:
    """Run streams in concurrent groups with the ``availableNow`` trigger. Stop all on failure."""
    queries: list[StreamingQuery] = []
    try:
        for group in batched(writers, _MAX_CONCURRENT_STREAMS):
            for writer in group:
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
