"""Removal of lines repeated across many documents, using a sharded minimal perfect hash.

The first pass computes the document frequency of each line hash and packs the counts into shards.
The second pass looks up each document's lines in the shards; line text is never shuffled or joined.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, struct

from watchfloor.llm.batches import sizes_to_offsets, to_utf8_bytes
from watchfloor.llm.frames import DOCUMENT_KEY, with_computed_columns, columns_except
from watchfloor.llm.perfect_hash import SHARD_BYTES_SQL, SHARD_SCHEMA, CountShard
from watchfloor.operators.lookup import LookupTable
from watchfloor.storage.scratch import materialize_with_metrics

_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"
_PROBES_PER_GROUP = 2**20


@dataclass(frozen=True)
class LineIndex:
    """A sharded index from line key to document frequency.

    Most keys occur in only one document. These are not stored, so lookups find no fingerprint.
    """

    shards: DataFrame
    shard_count: int
    size_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, keys_per_shard: int = 2**16) -> "LineIndex":
        """Build the index from all ``docs``. Hash partitioning keeps the shards evenly sized."""
        keys = with_computed_columns(
            docs.select("text"), _distinct_line_hashes, "keys array<binary>", "text"
        )
        key_counts = keys.selectExpr("explode(keys) AS key").groupBy("key").count()
        duplicate_counts, metrics = materialize_with_metrics(
            key_counts.filter("count > 1"), keys="count(*)"
        )
        shard_count = metrics["keys"] // keys_per_shard + 1
        index_df = (
            duplicate_counts.withColumn("shard", expr(_shard_id("key", shard_count)))
            .groupBy("shard")
            .applyInArrow(_build_shard, f"shard long, documents long, {SHARD_SCHEMA}")
        )
        shards, metrics = materialize_with_metrics(
            index_df, size=f"sum({SHARD_BYTES_SQL})"
        )
        return cls(shards, shard_count, metrics["size"] or 0)


def remove_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; blank lines are always kept. ``text`` is replaced, and ``n_lines`` and ``n_dropped``
    are added or overwritten. A null text is treated as one empty line. Every row counts as a
    document, regardless of id or duplicates. Empty input produces empty output.

    Args:
        index: A precomputed index, possibly from another corpus. Built from ``docs`` by default.
        broadcast_bytes: Maximum measured index size to broadcast. For larger indexes, line hashes
            are shuffled to the shards instead, with the same result.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    index = index or LineIndex.of(docs)
    probe = (
        _probe_broadcast_index
        if index.size_bytes <= broadcast_bytes
        else _probe_sharded_index
    )
    return probe(docs, index, min_documents)


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    shard_count = index.shard_count

    def is_frequent(digests: list[bytes]) -> np.ndarray:
        keys = _digests_to_uint64(digests)
        shard_ids = keys.view(">u4")[:, 0] % shard_count
        counts = np.zeros(len(keys), np.int64)
        for row in broadcast_shards.value:
            in_shard = shard_ids == row["shard"]
            counts[in_shard] = CountShard.from_row(row).lookup(keys[in_shard])
        return counts >= min_documents

    return with_computed_columns(
        docs,
        lambda texts: _remove_frequent_lines(texts, is_frequent),
        _RESULT_SCHEMA,
        "text",
    )


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Cogroup line hashes with their shards, salted by estimated load, and join the hits back."""

    def find_frequent_keys(probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts = CountShard.from_row(shard.to_pylist()[0]).lookup(
            _digests_to_uint64(to_utf8_bytes(probes["key"]))
        )
        return probes.select(["doc", "key"]).filter(counts >= min_documents)

    def drop_lines(texts: pa.Array, frequent_keys: pa.Array) -> list:
        keys_to_drop = set(to_utf8_bytes(frequent_keys.flatten()))
        return _remove_frequent_lines(
            texts, lambda keys: np.array([key in keys_to_drop for key in keys])
        )

    total_lines = docs.selectExpr(r"sum(regexp_count(text, '\n') + 1)").first()[0] or 0
    load_expr = f"documents + {total_lines // index.shard_count}"
    shards = index.shards.withColumn(
        "lanes", expr(f"({load_expr}) DIV {_PROBES_PER_GROUP} + 1")
    )
    keyed_df = docs.select(
        expr(f"{DOCUMENT_KEY} AS doc"),
        struct(*columns_except(docs, "text", "n_lines", "n_dropped")).alias("others"),
        "text",
    )
    probes = (
        with_computed_columns(
            keyed_df.drop("others"), _distinct_line_hashes, "keys array<binary>", "text"
        )
        .selectExpr("doc", "explode(keys) AS key")
        .withColumn("shard", expr(_shard_id("key", index.shard_count)))
    )
    routed_probes = LookupTable.of(shards.select("shard", "lanes")).join(
        probes, ["shard"]
    )
    salted_probes = routed_probes.withColumn("lane", expr("pmod(xxhash64(doc), lanes)"))
    replicated_shards = shards.withColumn(
        "lane", expr("explode(sequence(0L, lanes - 1))")
    )
    frequent_keys_df = (
        salted_probes.groupBy("shard", "lane")
        .cogroup(
            replicated_shards.withColumnRenamed("shard", "number").groupBy(
                "number", "lane"
            )
        )
        .applyInArrow(find_frequent_keys, probes.select("doc", "key").schema)
        .groupBy("doc")
        .agg(collect_set("key").alias("frequent"))
    )
    result_df = with_computed_columns(
        keyed_df.join(frequent_keys_df, "doc", "left"),
        drop_lines,
        _RESULT_SCHEMA,
        "text",
        "frequent",
    )
    return result_df.select("others.*", "text", "n_lines", "n_dropped")


def _hash_line(line: bytes) -> bytes:
    return xxhash.xxh3_128_digest(line.strip().lower())


def _distinct_line_hashes(texts: pa.Array) -> list[list[list[bytes]]]:
    blank_hashes = {_hash_line(b"")}
    return [
        [
            sorted(set(map(_hash_line, text.split(b"\n"))) - blank_hashes)
            for text in to_utf8_bytes(texts)
        ]
    ]


def _shard_id(key: str, shard_count: int) -> str:
    """Return a SQL expression for the first four bytes of ``key`` modulo the shard count."""
    return f"bigint(conv(hex(substring({key}, 1, 4)), 16, 10)) % {shard_count}"


def _digests_to_uint64(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _build_shard(entries: pa.Table) -> pa.Table:
    counts = entries["count"].to_numpy()
    shard = CountShard.build(_digests_to_uint64(to_utf8_bytes(entries["key"])), counts)
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "documents": [counts.sum()],
            **shard.to_columns(),
        }
    )


def _remove_frequent_lines(
    texts: pa.Array, is_frequent: Callable[[list[bytes]], np.ndarray]
) -> list:
    documents = [text.split(b"\n") for text in to_utf8_bytes(texts)]
    line_counts = np.array([len(lines) for lines in documents])
    offsets = sizes_to_offsets(line_counts)
    drop_mask = is_frequent(
        [_hash_line(line) for line in chain.from_iterable(documents)]
    )
    keep_mask = (~drop_mask).tolist()
    cleaned_texts = [
        b"\n".join(compress(lines, keep_mask[start:stop]))
        for lines, start, stop in zip(documents, offsets, offsets[1:])
    ]
    return [cleaned_texts, line_counts, np.diff(sizes_to_offsets(drop_mask)[offsets])]
