"""Windowed flow aggregates for dashboards and thresholds. Totals are final once a window closes.

Spark's watermark would silently drop late flows, so the job stores its own per-cloud watermark with
the table. See :mod:`watchfloor.streaming.rollups` for windows that late flows continue to update.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from watchfloor.catalog import Catalog
from watchfloor.detection.traffic import (
    FLOW_WINDOW,
    FLOW_WINDOW_KEY,
    aggregate_flow_windows,
)
from watchfloor.functions.sql import named, recode
from watchfloor.functions.values import add_duration
from watchfloor.storage.scratch import materialize
from watchfloor.storage.table import Batch, Written
from watchfloor.streaming.runner import StreamingJob, process_available_data

ALLOWED_LATENESS = timedelta(minutes=10)


def update_live_windows(
    flows_df: DataFrame,
    checkpoint_dir: str,
    catalog: Catalog,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Aggregate flows into ``live_flow_windows``, counting those in closed windows as ignored.

    A window closes permanently at the end of the run in which its cloud reports a flow at least
    ``allowed_lateness`` past the window's end. A flow whose event time is after its arrival time is
    counted but does not advance the watermark. Each batch appends its own totals without reading
    existing ones, so the only state is one watermark per cloud.
    """
    table = catalog["live_flow_windows"]
    initial_watermarks = table.marks()
    window_end = f"unix_micros({add_duration('window_start', FLOW_WINDOW)})"
    is_closed = (
        f"{window_end} <= {recode('provider', initial_watermarks)}"
        if initial_watermarks
        else "false"
    )
    candidate_watermark = (
        f"unix_micros({add_duration('event_time', -allowed_lateness)})"
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> Written:
        watermark_expr = (
            f"max({candidate_watermark}) FILTER (WHERE event_time <= landed_at)"
        )
        totals_df = materialize(
            aggregate_flow_windows(batch_df, reached=watermark_expr)
        )
        batch_watermarks = (
            totals_df.groupBy("provider").max("reached").dropna().collect()
        )
        current_watermarks = table.marks()
        new_watermarks = {
            cloud: max(watermark, current_watermarks.get(cloud, watermark))
            for cloud, watermark in batch_watermarks
        }
        metric_exprs = named(
            arrived_count="flow_count",
            flow_count=f"if({is_closed}, 0L, flow_count)",
            ignored_count=f"if({is_closed}, flow_count, 0L)",
            **{name: f"if({is_closed}, NULL, {name})" for name in ("bytes", "packets")},
        )
        return table.append(
            totals_df.selectExpr(*FLOW_WINDOW_KEY, *metric_exprs),
            batch,
            marks=new_watermarks,
        )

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
        StreamingJob(projected_df, f"{checkpoint_dir}/{table.name}", write_batch)
    )
