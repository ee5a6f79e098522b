"""Job input sources: landing tables and directories of raw files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from watchfloor.functions.sql import literal
from watchfloor.storage.files import HadoopPath

BATCH_BYTES_SETTING = "spark.watchfloor.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 2**40


@dataclass(frozen=True)
class LandingTable:
    """A Parquet table of delivered lines or files, stored as a single file or a directory."""

    path: str
    condition: str | None = None

    @classmethod
    def named(cls, data_dir: str, name: str) -> LandingTable:
        return cls(f"{str(data_dir).rstrip('/')}/{name}.parquet")

    def landed(self, after: datetime, until: datetime) -> LandingTable:
        """Return a source for rows that landed in ``(after, until]``, used to replay past runs."""
        time_filter = f"landed_at > {literal(after)} AND landed_at <= {literal(until)}"
        return replace(self, condition=time_filter)

    def __str__(self) -> str:
        return f"{self.path} where {self.condition}" if self.condition else self.path

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return (
            spark.read.schema(schema)
            .parquet(self.path)
            .filter(self.condition or "true")
        )

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        # A file stream accepts a single file only if its path is a glob pattern.
        parent_dir, separator, name = self.path.rstrip("/").rpartition("/")
        df = (
            create_file_stream_reader(spark)
            .schema(schema)
            .parquet(f"{parent_dir}{separator}{{{name}}}")
        )
        return df.filter(self.condition or "true")


# A string source is a directory of raw files, or a glob pattern matching such directories.
Source = str | LandingTable


def present(spark: SparkSession, sources: Iterable[Source]) -> list[Source]:
    """Deduplicate sources and skip missing ones, since an account may not have any data yet."""
    normalized_sources = (
        source if isinstance(source, LandingTable) else str(source).strip().rstrip("/")
        for source in sources
    )
    return [
        source
        for source in dict.fromkeys(normalized_sources)
        if source
        and HadoopPath(spark, getattr(source, "path", source)).matches_anything()
    ]


def group_sources_by_stream(
    spark: SparkSession, sources: Iterable[Source]
) -> dict[str, Source]:
    """Group existing sources, combining directories into one glob per bucket or file system.

    This lets any number of accounts share a stream and its commits. The keys do not depend on
    the directories, so new directories can be added at any time.
    """
    tables, paths_by_store = {}, defaultdict(set)
    for source in present(spark, sources):
        if isinstance(source, LandingTable):
            tables[str(source)] = source
        else:
            store, path = HadoopPath(spark, source).store_and_path()
            paths_by_store[store].add(
                path[1:] if "{" in path else path[1:].replace(",", "\\,")
            )
    globs = {
        store: f"{store}/{{{','.join(sorted(paths))}}}"
        for store, paths in paths_by_store.items()
    }
    return tables | globs


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that splits a backlog into micro-batches, so a failure replays only one."""
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    # By default, Spark ignores new files over a week older than the newest, such as restored files.
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
