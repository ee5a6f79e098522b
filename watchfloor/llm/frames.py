"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline, row_number, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from watchfloor.functions.sql import named_aggregates
from watchfloor.llm.batches import iter_equal_runs, iter_text_slices

# Join key that identifies a document even if its id is null or shared with another text.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'digest', xxhash64(text))"
_MIN_SALT_BUCKETS = 256
_ROWS_PER_BATCH = 2048


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``rows`` except ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    remaining = [name for name in rows.columns if name.lower() not in excluded]
    return [col(f"`{name.replace('`', '``')}`") for name in remaining]


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of ``inputs``.

    ``compute`` receives a few megabytes per call if the first input is text, and a few thousand
    rows otherwise. Other columns stay in the JVM, and the new columns are computed only once, even
    if a filter references them.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            is_nested = pa.types.is_nested(arrays[0].type)
            row_slices = iter_equal_runs(np.arange(len(batch)) // _ROWS_PER_BATCH)
            for batch_slice in row_slices if is_nested else iter_text_slices(arrays[0]):
                results = compute(*(array[batch_slice] for array in arrays))
                output_arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=arrow_fields)

    new_columns = inline(F.array(compute_udf(struct(*inputs))))
    return rows.select(*columns_except(rows, *output_schema.names), new_columns)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(
    rows: DataFrame, key: str, sample_size: int, row_count: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest hash of ``key``.

    Rows are pre-filtered by hash, using the approximate ``row_count``, to avoid fetching
    ``sample_size`` rows from every partition.
    """
    scaled_hash = F.expr(f"shiftrightunsigned(xxhash64({key}), 1) / pow(2, 63)")
    return (
        rows.where(scaled_hash <= (2 * sample_size + 100) / max(row_count, 1))
        .orderBy(scaled_hash, key)
        .limit(sample_size)
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join two large tables, salting ``fact_df`` by the hash of ``salt_by`` to mitigate skew.

    Rows of ``dim_df`` are replicated only for the salts their key has in ``fact_df``. A key with one
    fact row needs one copy, while a hot key is spread across all partitions.
    """
    salted_df = _with_salt(fact_df, salt_by)
    replicated_df = salted_df.select(*on, "_salt").distinct().join(dim_df, list(on))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: str = "true",
    **sums: str,
) -> DataFrame:
    """Add per-key ``sums`` to each row, keeping only groups whose totals satisfy ``having``.

    Unlike a plain window over the key, this shuffles only a key's partial sums to a single task.
    """
    salted_df = _with_salt(rows, salt_by)
    partial_sums = salted_df.groupBy(*keys, "_salt").agg(
        *named_aggregates(**{name: f"sum({expr})" for name, expr in sums.items()})
    )
    totals = partial_sums.withColumns(
        {name: F.sum(name).over(Window.partitionBy(*keys)) for name in sums}
    )
    return salted_df.join(totals.where(having), [*keys, "_salt"]).drop("_salt")


def find_duplicate_rows(rows: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Return all rows with a duplicate ``key``, scanning ``rows`` only once.

    Rows are first counted per key and salt. The first row of each salt bucket is then moved to a
    shared bucket to detect duplicates across salts.
    """
    salt_window = Window.partitionBy(key, "_salt")
    ranked_df = _with_salt(rows, salt_by).withColumns(
        {
            "_peers": count("*").over(salt_window),
            "_place": row_number().over(
                salt_window.orderBy(F.expr(f"struct({salt_by})"))
            ),
        }
    )
    regrouped_df = ranked_df.withColumn("_salt", F.expr("if(_place = 1, -1, _salt)"))
    counted_df = regrouped_df.withColumn("_delegates", count("*").over(salt_window))
    return counted_df.where("_peers > 1 OR _delegates > 1").select(*rows.columns)


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    num_buckets = max(_MIN_SALT_BUCKETS, get_shuffle_partitions(rows))
    return rows.withColumn(
        "_salt", F.expr(f"int(pmod(xxhash64({salt_by}), {num_buckets}))")
    )
