"""Incremental detection: each run reads only new flows rather than the full lookback window."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from watchfloor.catalog import Catalog
from watchfloor.detection.alerts import build_alerts
from watchfloor.detection.matching import build_indicator_index, match_flows
from watchfloor.functions.sql import recode
from watchfloor.intel.indicators import filter_active
from watchfloor.storage.table import Batch, Written
from watchfloor.streaming.runner import StreamingJob, process_available_data

logger = logging.getLogger(__name__)


def correlate_new_flows(
    flows_df: DataFrame, checkpoint_dir: str, catalog: Catalog, now: datetime
) -> None:
    """Match each micro-batch of flows against the current indicators and append the alerts.

    Each batch appends aggregates of its own matches without reading existing alerts, so per-cloud
    jobs can run concurrently. The table commits the batch ID with the rows, making replays
    idempotent, and tracks which bronze versions a recompute has already counted. If no indicators
    are active, flows are left for a later run.

    Args:
        checkpoint_dir: The checkpoint directory dedicated to this stream.
    """
    if filter_active(catalog["indicators"].read(), now).isEmpty():
        logger.warning(
            "no indicator is active; new flows wait until the feeds are back"
        )
        return

    def write_batch(batch_df: DataFrame, batch: Batch) -> Written:
        indicator_index = build_indicator_index(catalog["indicators"].read(), now)
        if indicator_index.is_empty:
            raise RuntimeError("the last indicator went during the run; the flows wait")
        recomputed_versions = catalog["alerts"].marks()
        if recomputed_versions and "_version" in batch_df.columns:
            batch_df = batch_df.filter(
                f"_version > {recode('_table', recomputed_versions, -1)}"
            )
        alerts_df = build_alerts(
            match_flows(batch_df.drop("_table", "_version"), indicator_index), now
        )
        return catalog["alerts"].append(alerts_df, batch, assuming=recomputed_versions)

    process_available_data(StreamingJob(flows_df, str(checkpoint_dir), write_batch))
