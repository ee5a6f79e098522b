"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance to it, and stored in key order. By the
triangle inequality, a vector in the annulus from r1 to r2 around pivot p is at least
max(d(q, p) - r2, r1 - d(q, p)) away from query q, and 2 q.x = |q|^2 + |x|^2 - d(q, x)^2 turns that
into an upper bound on its score. A query first searches the annuli of its nearest pivot, outwards
from its own distance. The k-th score found there is the threshold for pruning the remaining pivots
and annuli.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, lit, row_number

from watchfloor.functions.sql import named_aggregates
from watchfloor.llm.batches import iter_equal_runs
from watchfloor.llm.frames import (
    with_computed_columns,
    bounded_sample,
    get_shuffle_partitions,
)
from watchfloor.storage.scratch import materialize, materialize_to_parquet

_SHARD_ROWS = 4096
_ANNULUS_ROWS = 512
_QUERY_BLOCK_ROWS = 1024
_SAMPLE_PER_PIVOT = 32
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERY_TYPE = "struct<id: long, vector: array<long>, length: double, floor: long, distance: double>"
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which is ``embedding`` times ``scale``, rounded down.

    Embeddings that are null or contain a null, infinite or NaN component are dropped.
    """
    is_valid = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    scaled = f"transform(embedding, x -> floor({scale} * double(x)))"
    return vectors.filter(is_valid).selectExpr("vec_id", f"{scaled} AS vector")


@dataclass(frozen=True)
class PivotIndex:
    """A sharded index of integer vectors. Each shard belongs to one pivot, sorted by distance.

    Attributes:
        cells: One row per non-empty pivot: its ``inner`` and ``outer`` radius, its maximum vector
            norm (``longest``), and the number of salt buckets (``lanes``) its shards are spread
            across to avoid task skew on large pivots.
    """

    pivots: np.ndarray
    cells: pa.Table
    shards: DataFrame

    @classmethod
    def of(
        cls, vectors: DataFrame, max_pivots: int = 1024, cell_rows: int = 2048
    ) -> "PivotIndex":
        """Index every row of ``vectors`` (``vec_id``, ``vector``) that has an id and a vector.

        Fits one pivot per ``cell_rows`` rows, up to ``max_pivots``, on a sample of 32 rows per
        pivot. Pivots affect only performance. Shorter vectors are treated as zero-padded.
        """
        rows = _filter_valid_vectors(vectors)
        count, dim = rows.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 0)"
        ).first()
        num_pivots = min(max_pivots, count // cell_rows + 1)
        sample = bounded_sample(
            rows, "id", num_pivots * _SAMPLE_PER_PIVOT, count
        ).toArrow()
        pivots = _fit_centroids(
            _to_matrix(sample["vector"].combine_chunks(), dim).astype(float), num_pivots
        )

        keyed = materialize_to_parquet(_assign_pivots(rows, pivots))
        extent = {
            "inner": "min(distance)",
            "outer": "max(distance)",
            "longest": "max(length)",
        }
        # Queries are replicated to every salt bucket, so size each to a task's share of the index.
        num_buckets = f"int(count(*) DIV {max(_SHARD_ROWS, count // get_shuffle_partitions(rows))} + 1)"
        cells = materialize(
            keyed.groupBy("pivot").agg(*named_aggregates(**extent, lanes=num_buckets))
        )
        sort_keys = ["pivot", "distance", "id"]
        shards = (
            keyed.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                _pack_shards, f"pivot int, rows array<{keyed.schema.simpleString()}>"
            )
            .join(broadcast(cells.select("pivot", "lanes")), "pivot")
            .selectExpr(
                "pivot", "int(pmod(xxhash64(rows[0].id), lanes)) AS lane", "rows"
            )
        )
        return cls(pivots, cells.toArrow(), materialize(shards))

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k vectors.

        A query never matches its own id, ties go to the smaller id, and fewer than k rows are
        returned only if there are too few vectors. Duplicate indexed rows are separate results;
        queries are deduplicated by id, keeping the lexicographically smallest vector. Scores
        saturate at 64 bits. The output is empty if there are no queries or no vectors.
        """
        deduped = (
            _filter_valid_vectors(queries)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        keyed = materialize(_assign_pivots(deduped, self.pivots))
        first_pass = materialize(
            self._visit(keyed.withColumn("floor", lit(_LOWEST)), k, home=True)
        )
        thresholds = first_pass.filter(f"rank = {k}").selectExpr(
            "query_id AS id", "score AS floor"
        )
        with_thresholds = keyed.join(thresholds, "id", "left").withColumn(
            "floor", coalesce("floor", lit(_LOWEST))
        )
        return _rank_top_k(
            first_pass.union(self._visit(with_thresholds, k, home=False)), k
        )

    def _visit(self, queries: DataFrame, k: int, home: bool) -> DataFrame:
        """Return each query's top k vectors that score at least its ``floor`` threshold.

        Searches the query's nearest pivot if ``home`` is true, and all other pivots otherwise.
        """
        route = partial(
            _route_queries, pivots=self.pivots, cells=self.cells.to_pylist(), home=home
        )
        blocks = queries.mapInArrow(
            route, f"pivot int, lanes int, queries array<{_QUERY_TYPE}>"
        )
        salted = blocks.selectExpr(
            "pivot", "explode(sequence(0, lanes - 1)) AS lane", "queries"
        )
        # These partitions are compute-heavy for their size, so they must not be coalesced.
        num_partitions = get_shuffle_partitions(queries)
        left, right = (
            df.repartition(num_partitions, "pivot", "lane")
            for df in (salted, self.shards)
        )
        joined = left.join(right.hint("shuffle_hash"), ["pivot", "lane"]).select(
            "queries", "rows"
        )
        return _rank_top_k(
            joined.mapInArrow(partial(_search_shards, k=k), _RESULT_SCHEMA), k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    casts = ("bigint(vec_id) AS id", "CAST(vector AS array<bigint>) AS vector")
    return vectors.filter(is_valid).selectExpr(*casts)


def _assign_pivots(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_keys(vectors: pa.Array) -> list[np.ndarray]:
        points = _to_matrix(vectors, pivots.shape[1]).astype(float)
        distances = _pairwise_distances(points, pivots)
        nearest = distances.argmin(axis=1).astype(np.int32)
        return [nearest, distances.min(axis=1), np.linalg.norm(points, axis=1)]

    return with_computed_columns(
        rows, compute_keys, "pivot int, distance double, length double", "vector"
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dim`` columns.

    Truncation is safe because the dropped components would only be multiplied by zeros.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(dim, sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))


def _fit_centroids(sample: np.ndarray, count: int, iterations: int = 8) -> np.ndarray:
    """Run k-means on the sample, initialized from its first rows."""
    centroids = (
        np.unique(sample[:count], axis=0)
        if sample.size
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(iterations):
        chunks = np.array_split(sample, len(sample) // _SHARD_ROWS + 1)
        nearest = np.concatenate(
            [_pairwise_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        for cluster in np.unique(nearest):
            centroids[cluster] = sample[nearest == cluster].mean(axis=0)
    return centroids


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in iter_equal_runs(batch["pivot"].to_numpy()):
            for start in range(cell.start, cell.stop, _SHARD_ROWS):
                rows = batch[start : min(start + _SHARD_ROWS, cell.stop)]
                yield pa.record_batch(
                    {"pivot": rows["pivot"][:1], "rows": _to_single_list_array(rows)}
                )


def _to_single_list_array(rows: pa.RecordBatch) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(rows)], rows.to_struct_array())


def _score_upper_bound(norm, distance, inner, outer, max_norm) -> np.ndarray:
    """Bound the score within an annulus for a query with ``norm`` at ``distance`` from a pivot."""
    gap = np.maximum(0, np.maximum(distance - outer, inner - distance))
    tolerance = 1 + 1e-6 * (norm + max_norm + distance + outer) ** 2
    return np.minimum((norm**2 + max_norm**2 - gap**2) / 2, norm * max_norm) + tolerance


def _route_queries(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, cells: list[dict], home: bool
) -> Iterator[pa.RecordBatch]:
    """Yield, for each pivot, blocks of the queries that must search it."""
    for batch in batches:
        points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        nearest, norms, thresholds = (
            batch[name].to_numpy() for name in ("pivot", "length", "floor")
        )
        for cell in cells:
            distances = _pairwise_distances(points, pivots[[cell["pivot"]]])[:, 0]
            bounds = _score_upper_bound(
                norms, distances, cell["inner"], cell["outer"], cell["longest"]
            )
            queries = (
                batch.select(["id", "vector", "length", "floor"])
                .append_column("distance", pa.array(distances))
                .filter(((nearest == cell["pivot"]) == home) & (bounds >= thresholds))
            )
            routing_cols = {
                name: pa.array([cell[name]], pa.int32()) for name in ("pivot", "lanes")
            }
            for start in range(0, len(queries), _QUERY_BLOCK_ROWS):
                block = _to_single_list_array(
                    queries[start : start + _QUERY_BLOCK_ROWS]
                )
                yield pa.record_batch({**routing_cols, "queries": block})


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, rows in zip(batch["queries"], batch["rows"]):
            yield _search_annuli(queries.values, rows.values, k)


def _search_annuli(
    queries: pa.StructArray, rows: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Scan a shard's annuli by descending bound for each query, until none can change its top k."""
    dim = rows.field("vector").value_lengths().to_numpy().max()
    query_vectors = _to_matrix(queries.field("vector"), dim)
    vectors = _to_matrix(rows.field("vector"), dim)
    query_ids, distances = (
        queries.field(name).to_numpy() for name in ("id", "distance")
    )
    ids, radii, norms = (
        rows.field(name).to_numpy() for name in ("id", "distance", "length")
    )

    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    outer, max_norms = (
        np.maximum.reduceat(values, starts) for values in (radii, norms)
    )
    query_norms = queries.field("length").to_numpy()[:, None]
    bounds = _score_upper_bound(
        query_norms, distances[:, None], radii[starts], outer, max_norms
    )

    thresholds = queries.field("floor").to_numpy().copy()
    top_k = np.zeros((3, 0), np.int64)
    for annuli in np.argsort(-bounds, axis=1, kind="stable").T:
        is_active = bounds[np.arange(len(annuli)), annuli] >= thresholds
        if not is_active.any():
            break
        hits = [top_k]
        for annulus in np.unique(annuli[is_active]):
            query_idx = np.flatnonzero(is_active & (annuli == annulus))
            row_slice = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
            scores = _inner_products(query_vectors[query_idx], vectors[row_slice])
            not_self = query_ids[query_idx, None] != ids[row_slice]
            if scores.shape[1] >= k:
                kth = np.partition(np.where(not_self, scores, _LOWEST), -k, axis=1)[
                    :, -k
                ]
                thresholds[query_idx] = np.maximum(thresholds[query_idx], kth)
            hit_rows, hit_cols = np.nonzero(
                not_self & (scores >= thresholds[query_idx, None])
            )
            hits.append(
                np.stack(
                    [
                        query_idx[hit_rows],
                        ids[row_slice][hit_cols],
                        scores[hit_rows, hit_cols],
                    ]
                )
            )
        top_k = _prune_to_top_k(np.concatenate(hits, axis=1), thresholds, k)
    return pa.record_batch(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _prune_to_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top k (query, id, score) columns of ``hits``.

    Updates ``thresholds`` in place to the k-th score.
    """
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    ranks = 1 + np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    thresholds[hits[0, ranks == k]] = hits[2, ranks == k]
    return hits[:, ranks <= k]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products: in floats if partial sums fit 53 bits, else in Python ints."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, _LOWEST, _HIGHEST).astype(np.int64)
