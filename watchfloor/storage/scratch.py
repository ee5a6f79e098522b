"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir``.

Nothing is held on an executor's own disk, so losing an executor loses no finished step.
"""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from watchfloor.functions.sql import named_aggregates
from watchfloor.storage.files import HadoopPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to compute them once and truncate their lineage."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics of bounded size in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *named_aggregates(**metrics))
    )
    return materialized_df, observation.get


def materialize_with_dates(
    rows: DataFrame, date_expr: str
) -> tuple[DataFrame, list[str | None]]:
    """Materialize ``rows`` and collect their distinct dates, as strings to support any year."""
    materialized_df, metrics = materialize_with_metrics(
        rows, days=f"collect_set(struct(string({date_expr})))"
    )
    return materialized_df, [date_str for (date_str,) in metrics["days"]]


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for large data: Parquet is smaller and supports column pruning.

    Shuffle files for ``rows`` are removed immediately rather than at a later garbage collection.
    """
    spark = rows.sparkSession
    output_dir = f"{create_scratch_dir(spark)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(output_dir)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(output_dir)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = HadoopPath(
        spark, f"{_get_checkpoint_dir(spark)}/scratch-{uuid4().hex}"
    )
    scratch_dir.delete_on_exit()
    return scratch_dir.path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="watchfloor-"))
    return sc.getCheckpointDir()
