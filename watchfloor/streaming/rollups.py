"""Stateful streaming jobs that produce exact results however late an event arrives.

A watermark bounds Spark's state store by dropping late data, and without one the state grows
indefinitely. These jobs keep their state in tables partitioned by event date instead. Each batch
reads and rewrites only the affected partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from watchfloor.catalog import Catalog
from watchfloor.detection.traffic import (
    FLOW_WINDOW_KEY,
    FLOW_WINDOW_TOTALS,
    aggregate_flow_windows,
)
from watchfloor.functions.sql import named
from watchfloor.functions.values import utc_date
from watchfloor.investigation import sessions
from watchfloor.operators.merge import build_sum_assignments, merge
from watchfloor.operators.rows import first_per_key
from watchfloor.storage.scratch import materialize_with_dates
from watchfloor.storage.table import Batch, Written
from watchfloor.streaming.runner import StreamingJob, process_available_data


def roll_up_flow_windows(
    flows_df: DataFrame, checkpoint_dir: str, catalog: Catalog
) -> None:
    """Merge a stream of flows into the ten-minute totals in ``flow_windows``."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> Written:
        partition_exprs = named(event_date=utc_date("window_start"))
        totals_df, event_dates = _materialize_with_event_dates(
            aggregate_flow_windows(batch_df).selectExpr("*", *partition_exprs)
        )

        def merge_totals(existing_df: DataFrame) -> DataFrame:
            merged_df = merge(
                existing_df,
                totals_df,
                FLOW_WINDOW_KEY,
                build_sum_assignments(*FLOW_WINDOW_TOTALS),
            )
            return merged_df.hint("rebalance", "event_date")

        return catalog["flow_windows"].rewrite(merge_totals, event_dates, batch)

    # The optimizer cannot see into foreachBatch, so prune columns beforehand.
    projected_df = flows_df.select(
        "event_time",
        "landed_at",
        "provider",
        "account_id",
        "action",
        "bytes",
        "packets",
    )
    process_available_data(
        StreamingJob(projected_df, f"{checkpoint_dir}/flow_windows", write_batch)
    )


def deduplicate_host_events(
    silver_df: DataFrame, checkpoint_dir: str, catalog: Catalog
) -> Written:
    """Deduplicate a silver stream by event ID and append new events to ``unique_host_events``."""
    target = catalog["unique_host_events"]

    def write_batch(batch_df: DataFrame, batch: Batch) -> Written:
        deduplicated_df, event_dates = _materialize_with_event_dates(
            first_per_key(batch_df, ["event_id"], ["ingested_at"])
        )
        # Duplicates share an event time, so an existing one can only be in the same date partition.
        new_events_df = deduplicated_df.join(
            target.read_partitions(event_dates), "event_id", "left_anti"
        )
        return target.append(new_events_df, batch)

    events_df = silver_df.selectExpr(
        "* EXCEPT (raw_event)", *named(event_date=utc_date("event_time"))
    )
    return process_available_data(
        StreamingJob(events_df, f"{checkpoint_dir}/unique_host_events", write_batch)
    )


def maintain_login_sessions(
    silver_df: DataFrame,
    checkpoint_dir: str,
    catalog: Catalog,
    session_gap: timedelta = sessions.SESSION_GAP,
) -> None:
    """Incrementally update ``login_sessions`` from a silver stream, including open sessions.

    A late event may extend a session or merge two, and a late duplicate may even have a different
    user. Sessions are therefore rebuilt from the events of each affected date, and no other
    partition is written. Partial sessions that span midnight are merged when the table is read.
    """
    events_table = catalog["session_events"]

    def write_batch(batch_df: DataFrame, batch: Batch) -> Written:
        new_events_df, event_dates = _materialize_with_event_dates(batch_df)
        events_table.append(new_events_df, batch)
        partial_sessions_df = sessions.build_partial_sessions(
            events_table.read_partitions(event_dates), session_gap
        )
        sessions_df = sessions.join_pieces(partial_sessions_df, within_days=True)
        return catalog["login_sessions"].rewrite(
            lambda _: sessions_df, event_dates, batch
        )

    process_available_data(
        StreamingJob(
            sessions.select_session_events(silver_df),
            f"{checkpoint_dir}/login_sessions",
            write_batch,
        )
    )


def _materialize_with_event_dates(df: DataFrame) -> tuple[DataFrame, list[str | None]]:
    return materialize_with_dates(df, "event_date")
