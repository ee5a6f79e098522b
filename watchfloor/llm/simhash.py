"""Near-duplicate detection using SimHash and single-wildcard segment signatures.

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment
that differs in at most one bit. Those segment values match either exactly or once that bit is
replaced by a wildcard. Signatures are built from *distinct* segment values, so the equi-join on
them matches at most two rows per key, no matter how many documents are similar.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, to_json, xxhash64

from watchfloor.functions.sql import named
from watchfloor.llm.batches import sizes_to_offsets, to_utf8_bytes
from watchfloor.llm.components import connected_components, union_sets
from watchfloor.llm.frames import DOCUMENT_KEY, with_computed_columns, salted_join
from watchfloor.operators.rows import union_all
from watchfloor.storage.scratch import materialize, materialize_with_metrics

_SEED = 42
# A cell is a bucket of fingerprints in the same scope that share a value in a given segment.
_SEGMENT_KEYS = ["scope_mask", "scope", "segment", "rest"]
_CELL_KEYS = [*_SEGMENT_KEYS, "value"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_group_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id) per row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Null and
    blank texts have fingerprint zero and are linked like any other. Duplicate rows are preserved.
    Rows with a null id are linked too, and ``component_id`` is null if all ids in the connected
    component are null. Other columns are ignored. Empty input returns no rows.

    Args:
        max_group_size: Maximum number of candidates compared as one group in a task. Larger groups
            are split further on their remaining bits, without losing any links.
    """
    components = _assign_components(docs, shingle_words, max_distance, max_group_size)
    return components.selectExpr(
        "doc.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_group_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` component, the one with the minimum id.

    All columns are preserved. Ties on id are broken by the digest of the text and row.
    """
    components = _assign_components(docs, shingle_words, max_distance, max_group_size)
    canonical_keys = components.filter("doc = keeper").select("doc").distinct()
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "struct(*) AS row")
    metadata = col("row").dropFields("text")
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(xxhash64(to_json(metadata)))
    )
    canonical_docs = keyed_docs.join(
        canonical_keys.hint("shuffle_hash"), "doc", "left_semi"
    )
    return (
        canonical_docs.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of the word shingles. A short text forms a single shingle."""
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_group_size: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    Each edge has ``high`` > ``low``. The input must be deduplicated on ``fingerprint``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie from 0 to 63")
    scoped = fingerprints.selectExpr(
        "fingerprint", *named(scope_mask="0L", scope="0L", rest="-1L")
    )
    # When few bits remain, the group size is already bounded and needs no further splitting.
    is_oversized = f"size > {max_group_size} AND bit_count(rest) > {max_distance}"
    groups = []
    while True:
        candidates, metrics = materialize_with_metrics(
            _find_candidate_groups(scoped, max_distance // 2 + 1),
            crowded=f"count_if({is_oversized})",
        )
        groups.append(
            candidates.filter(f"NOT ({is_oversized})")
            .groupBy("scope_mask", "scope", "rest")
            .agg(collect_set("fingerprint").alias("members"))
            .select("members")
        )
        if not metrics["crowded"]:
            verify = partial(_verify_candidate_links, max_distance=max_distance)
            return union_all(groups).mapInArrow(verify, "high long, low long")
        scoped = candidates.filter(is_oversized).drop("size").distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_group_size: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and component's canonical key (``keeper``)."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)]]

    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
    hashed_docs = materialize(
        with_computed_columns(
            keyed_docs, compute_fingerprints, "fingerprint long", "text"
        ).drop("text")
    )
    min_doc = expr("min(struct(doc.doc_id IS NULL AS unnamed, doc)) AS least")
    unique_fingerprints = materialize(hashed_docs.groupBy("fingerprint").agg(min_doc))
    roots = connected_components(
        link_fingerprints(unique_fingerprints, max_distance, max_group_size)
    )
    components = unique_fingerprints.join(
        roots, expr("fingerprint = node"), "left"
    ).selectExpr("fingerprint", "least", "coalesce(root, fingerprint) AS root")
    canonical_keys = components.groupBy("root").agg(expr("min(least).doc AS keeper"))
    labels = salted_join(components, canonical_keys, ["root"], "fingerprint").select(
        "fingerprint", "keeper"
    )
    return salted_join(hashed_docs, labels, ["fingerprint"], "doc")


def _find_candidate_groups(scoped: DataFrame, num_segments: int) -> DataFrame:
    """Split each scope into groups of two or more that share a signature on the ``rest`` bits.

    A scope is the set of fingerprints whose bits under ``scope_mask`` equal ``scope``. Each group
    is returned as a new scope, along with its ``size``.
    """
    segmented = scoped.withColumn("bits", expr(_single_bit_masks("rest"))).selectExpr(
        "*",
        f"""explode(transform(sequence(0, {num_segments - 1}), number -> aggregate(
                filter(bits, (bit, place) -> place * {num_segments} DIV size(bits) = number),
                0L, (mask, bit) -> mask | bit))) AS segment""",
    )
    members = materialize(
        segmented.selectExpr(
            "fingerprint",
            "scope_mask",
            "scope",
            "segment",
            *named(rest="rest & ~segment", value="fingerprint & segment"),
        )
    )
    cells = members.groupBy(*_CELL_KEYS).agg(F.count("*").alias("size"))
    variants = (
        cells.selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(segment, place) = 1")
        .selectExpr("*", "value & ~shiftleft(1L, place) AS signature")
    )
    bit_unset = variants.filter("value = signature").drop("value")
    bit_set = (
        variants.filter("value != signature")
        .drop("value")
        .withColumnRenamed("size", "more")
    )
    one_bit_matches = bit_unset.join(
        bit_set, [*_SEGMENT_KEYS, "place", "signature"]
    ).selectExpr(
        *_SEGMENT_KEYS,
        "signature",
        *named(wildcard="shiftleft(1L, place)", size="size + more"),
    )
    exact_matches = cells.filter("size > 1").selectExpr(
        *_SEGMENT_KEYS, "value AS signature", "0L AS wildcard", "size"
    )
    candidate_cells = one_bit_matches.union(exact_matches).selectExpr(
        "*", "explode(array_distinct(array(signature, signature | wildcard))) AS value"
    )
    return salted_join(members, candidate_cells, _CELL_KEYS, "fingerprint").selectExpr(
        "fingerprint",
        *named(
            scope_mask="scope_mask | (segment & ~wildcard)", scope="scope | signature"
        ),
        "rest",
        "size",
    )


def _single_bit_masks(mask: str) -> str:
    all_bits = ", ".join(f"shiftleft(1L, {position})" for position in range(64))
    return f"filter(array({all_bits}), bit -> (bit & {mask}) != 0)"


def _verify_candidate_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each group, and emit a spanning forest instead of all pairs."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        group_end = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in count(1):
            left = left[left + offset < group_end[left]]
            if not len(left):
                break
            differing_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matched = left[np.bitwise_count(differing_bits) <= max_distance]
            union_sets(roots, node_indices[matched], node_indices[matched + offset])
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[roots][is_non_root]}
        )
