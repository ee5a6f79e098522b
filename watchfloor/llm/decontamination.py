"""Benchmark contamination detection using cosine similarity over sliding windows.

Each benchmark item is compared with item-sized document windows by the exact cosine similarity of
their weighted word shingles. A shingle index prunes only windows that cannot reach the similarity
threshold. The items are broadcast, so windows are never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from watchfloor.functions.sql import named_aggregates, named
from watchfloor.llm.batches import (
    NOT_LETTERS_OR_DIGITS,
    Words,
    iter_equal_runs,
    expand_ranges,
    shingle_hashes,
)
from watchfloor.llm.frames import (
    DOCUMENT_KEY,
    with_computed_columns,
    columns_except,
    with_group_totals,
)
from watchfloor.llm.hamming import HammingIndex
from watchfloor.operators.rows import union_all
from watchfloor.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_to_parquet,
)

_MATCHES_SCHEMA = (
    "array<struct<similarity: double, item_id: bigint, start: int, stop: int>>"
)
_RESULT_COLUMNS = ("contaminated", "similarity", "matches")
_WINDOW_BATCH_SIZE = 2**15
_WINDOWS_PER_CACHE_BLOCK = 2**12
_MAX_VOTES_PER_BYTE = 255
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    Attributes:
        shingle_words: Number of words per shingle, at least 2. A shorter item is treated as a
            single shingle, so it matches wherever its words appear consecutively.
        min_similarity: Cosine similarity threshold, above 0. Shingles are IDF-weighted across items.
        radius: Maximum Hamming distance between the word-bigram SimHashes of a window and an item
            for them to be compared. Setting it misses some edited copies. If None, no window that
            reaches ``min_similarity`` is missed.
        size_slack: When ``radius`` is set, items share a window size up to this fraction shorter
            than their length, and every item window of that size is indexed. The number of passes
            over a text is then logarithmic in item length. At 0, each length has its own size.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    size_slack: float = 0.1


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    words_per_pass: int = 200_000,
) -> DataFrame:
    """Add ``contaminated``, the highest ``similarity`` and all ``matches`` (best first) to ``docs``.

    Each match gives the word range of an item's best window. Words are case-insensitive runs of
    letters and digits. Windows are clipped to the text boundaries, so a text shorter than an item
    is also compared with it in full.

    Texts and items with no words never match, and unmatched texts have similarity 0. Items are
    deduplicated, and ties between windows go to the first. Each row is evaluated independently,
    regardless of its id. Empty input produces empty output.

    Args:
        benchmark: Benchmark items, with columns ``item_id`` and ``text``.
        words_per_pass: Approximate number of benchmark words broadcast at once. Larger benchmarks
            take multiple scans, whose matches are joined back to the documents.
    """
    items, metrics = materialize_with_metrics(
        _compute_item_weights(benchmark, config.shingle_words), words="sum(size(words))"
    )
    num_passes = (metrics["words"] or 0) // words_per_pass + 1

    def with_matches(rows: DataFrame, pass_idx: int) -> DataFrame:
        pass_items = items.filter(
            f"pmod(xxhash64(item_id, words), {num_passes}) = {pass_idx}"
        )
        index = _ItemIndex(pass_items.toArrow().to_pylist(), config)
        return with_computed_columns(
            rows, index.matches, f"matches {_MATCHES_SCHEMA}", "text"
        )

    rows = docs.select(
        struct(*columns_except(docs, *_RESULT_COLUMNS)).alias("row"), "doc_id", "text"
    )
    if num_passes == 1:
        result_df = with_matches(rows, 0)
    else:
        keyed_df = rows.selectExpr("*", f"{DOCUMENT_KEY} AS doc")
        matches_df = union_all(
            materialize_to_parquet(
                with_matches(keyed_df, pass_idx).selectExpr(
                    "doc", "explode(matches) AS match"
                )
            )
            for pass_idx in range(num_passes)
        )
        matches_by_doc = matches_df.groupBy("doc").agg(
            *named_aggregates(matches="collect_set(match)")
        )
        result_df = keyed_df.join(matches_by_doc, "doc", "left")
    return result_df.selectExpr(
        "row.*",
        *named(
            contaminated="(size(matches) > 0) IS TRUE",
            similarity="coalesce(array_max(matches.similarity), 0)",
            matches="coalesce(sort_array(matches, false), array())",
        ),
    )


def window_fingerprints(
    word_hashes: np.ndarray, sizes: list[int]
) -> dict[int, np.ndarray]:
    """Compute the word-bigram SimHash of every sliding window, keyed by window size in words.

    Per-bit votes are differences of prefix sums. Eight one-byte counters are packed into each
    uint64; carries cancel in a difference of at most 255 votes, so longer windows are summed in
    chunks.
    """
    bigrams = shingle_hashes(word_hashes, 2)
    prefix_sums = np.zeros((len(bigrams) + 1, 8), np.uint64)
    np.unpackbits(bigrams.view(np.uint8)).view(np.uint64).reshape(-1, 8).cumsum(
        axis=0, out=prefix_sums[1:]
    )

    def count_votes(start: int, stop: int, span: int) -> np.ndarray:
        chunk_size = min(span, _MAX_VOTES_PER_BYTE)
        return (
            prefix_sums[start + chunk_size : stop + chunk_size]
            - prefix_sums[start:stop]
        ).view(np.uint8)

    fingerprints_by_size = {
        size: np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64) for size in sizes
    }
    for start in range(0, len(bigrams), _WINDOWS_PER_CACHE_BLOCK):
        for size, fingerprints in fingerprints_by_size.items():
            span, stop = size - 1, min(
                start + _WINDOWS_PER_CACHE_BLOCK, len(fingerprints)
            )
            votes = count_votes(start, stop, span)
            for offset in range(_MAX_VOTES_PER_BYTE, span, _MAX_VOTES_PER_BYTE):
                votes = votes.astype(np.int32) + count_votes(
                    start + offset, stop + offset, span - offset
                )
            fingerprints[start:stop] = np.packbits(votes > span // 2).view(np.uint64)
    return fingerprints_by_size


def _compute_item_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's word hashes and the IDF weights of its shingles."""

    def hash_texts(texts: pa.Array) -> list[list]:
        words = Words.of(texts, NOT_LETTERS_OR_DIGITS)
        word_hashes = np.split(words.hashes(), words.offsets[1:-1])
        shingles = [
            np.unique(shingle_hashes(item, min(shingle_words, len(item))))
            for item in word_hashes
        ]
        return [
            [array.view(np.int64) for array in column]
            for column in (word_hashes, shingles)
        ]

    texts = benchmark.select("item_id", "text").distinct()
    items, metrics = materialize_with_metrics(
        with_computed_columns(
            texts, hash_texts, "words array<long>, shingles array<long>", "text"
        )
        .filter("size(words) > 0")
        .selectExpr("item_id", "words", "shingles", "xxhash64(item_id, text) AS item"),
        count="count(*)",
    )
    shingles = materialize(items.selectExpr("item", "explode(shingles) AS shingle"))
    idf_expr = f"ln(1 + {metrics['count']} / holders)"
    weights = (
        with_group_totals(shingles, ["shingle"], "item", holders="1")
        .groupBy("item")
        .agg(
            *named_aggregates(
                weights=f"map_from_entries(collect_list(struct(shingle, {idf_expr})))"
            )
        )
    )
    rare_weight = lit(math.log1p(metrics["count"])).alias("rare_weight")
    return items.join(weights, "item").select(
        "item_id", "words", "weights", rare_weight
    )


class _BenchmarkItem:
    """A benchmark item represented as a vector of weighted shingles."""

    def __init__(self, row: dict, shingle_words: int):
        self.item_id = row["item_id"]
        self.words = np.array(row["words"]).view(np.uint64)
        self._weights = dict(row["weights"])
        self._rare_weight = row["rare_weight"]
        self.shingle_words = min(shingle_words, len(self.words))
        self._vector = self._unit_vector(self.words)
        self.shingles = np.array(list(self._vector), np.int64).view(np.uint64)
        self.shares = np.array(list(self._vector.values())) ** 2

    def similarity(self, window: np.ndarray) -> float:
        """Return the cosine similarity to a window. Shingles not in the item get the maximum IDF."""
        if np.array_equal(window, self.words):
            return 1.0
        entries = self._unit_vector(window).items()
        return min(
            1.0, sum(value * self._vector.get(shingle, 0) for shingle, value in entries)
        )

    def _unit_vector(self, words: np.ndarray) -> dict[int, float]:
        counts = Counter(
            shingle_hashes(words, self.shingle_words).view(np.int64).tolist()
        )
        vector = {
            key: n * self._weights.get(key, self._rare_weight)
            for key, n in counts.items()
        }
        norm = math.hypot(*vector.values())
        return {key: value / norm for key, value in vector.items()}


class _ItemIndex:
    """An index of benchmark items that finds and verifies candidate windows."""

    def __init__(self, rows: list[dict], config: MatchConfig):
        self._min_similarity = config.min_similarity
        self._searches = []
        items = [_BenchmarkItem(row, config.shingle_words) for row in rows]
        for size in {item.shingle_words for item in items}:
            group = [item for item in items if item.shingle_words == size]
            use_exact = config.radius is None or size < config.shingle_words
            search_cls = _ShingleSearch if use_exact else _FingerprintSearch
            self._searches.append(search_cls(group, config))

    def matches(self, texts: pa.Array) -> list[list]:
        """Return the best verified window of every matching item, for each text."""
        words = Words.of(texts, NOT_LETTERS_OR_DIGITS)
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        matches_by_text = [[] for _ in range(len(texts))]
        candidates = (search.candidates(hashes, words) for search in self._searches)
        for text_idx, item, starts in chain.from_iterable(candidates):
            text_start, text_stop = offsets[text_idx : text_idx + 2]
            windows = [
                (max(pos, text_start), min(pos + len(item.words), text_stop))
                for pos in sorted(starts)
            ]
            scores = [item.similarity(hashes[start:stop]) for start, stop in windows]
            if scores and max(scores) >= self._min_similarity:
                start, stop = windows[scores.index(max(scores))]
                matches_by_text[text_idx].append(
                    (max(scores), item.item_id, start - text_start, stop - text_start)
                )
        return [matches_by_text]


class _ShingleSearch:
    """Finds every window that could reach the threshold, for items with the same shingle length.

    A shingle's share is its squared component in the item's unit vector. By Cauchy-Schwarz, a
    window's squared cosine similarity is at most the total share of the shingles it contains.
    """

    def __init__(self, items: list[_BenchmarkItem], config: MatchConfig):
        self._items = items
        self._shingle_words = items[0].shingle_words
        self._least_share = config.min_similarity**2 * (1 - _ROUNDING_TOLERANCE)
        self._granted, entries = np.zeros(len(items)), []
        for i, item in enumerate(items):
            # Low-weight shingles occur in many items, so skip them and assume every text has them.
            order = np.argsort(item.shares)
            is_skipped = item.shares[order].cumsum() <= self._least_share / 2
            self._granted[i], indexed = (
                item.shares[order[is_skipped]].sum(),
                order[~is_skipped],
            )
            entries.append(
                (item.shingles[indexed], item.shares[indexed], np.full(len(indexed), i))
            )
        shingles, shares, item_indices = map(np.concatenate, zip(*entries))
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._shares = shares[order]
        self._owners = item_indices[order]

    def candidates(self, hashes: np.ndarray, words: Words) -> Iterator[tuple]:
        """Yield (text index, item, start offsets) for windows with enough shingle overlap."""
        shingles = shingle_hashes(hashes, self._shingle_words)
        hits = pc.indices_nonzero(
            pc.is_in(shingles, pa.array(self._shingles))
        ).to_numpy()
        text_indices = words.text_numbers()
        valid_hits = hits[
            text_indices[hits] == text_indices[hits + self._shingle_words - 1]
        ]
        for run in iter_equal_runs(text_indices[valid_hits]):
            text_idx = text_indices[valid_hits[run.start]]
            if items := self._items_among(np.unique(shingles[valid_hits[run]])):
                text_start, text_stop = words.offsets[text_idx : text_idx + 2]
                positions = text_start + np.argsort(
                    shingles[text_start : text_stop - self._shingle_words + 1]
                )
                sorted_shingles = shingles[positions]
                yield from (
                    (text_idx, item, self._starts(item, sorted_shingles, positions))
                    for item in items
                )

    def _items_among(self, shingles: np.ndarray) -> list[_BenchmarkItem]:
        """Return the items that could reach the threshold given these distinct shingles."""
        _, entries = _find_matching_indices(shingles, self._shingles)
        item_indices, inverse = np.unique(self._owners[entries], return_inverse=True)
        max_overlap = (
            np.bincount(inverse, self._shares[entries]) + self._granted[item_indices]
        )
        return [self._items[i] for i in item_indices[max_overlap >= self._least_share]]

    def _starts(
        self, item: _BenchmarkItem, sorted_shingles: np.ndarray, positions: np.ndarray
    ) -> list[int]:
        """Return candidate window offsets, given a text's sorted shingles and their positions."""
        shingle_indices, entries = _find_matching_indices(
            item.shingles, sorted_shingles
        )
        order = np.argsort(positions[entries])
        hits = positions[entries][order]
        prefix_sums = np.append(0, item.shares[shingle_indices][order].cumsum())
        span = len(item.words) - self._shingle_words + 1
        gaps = np.diff(hits, prepend=hits[0] - span)
        _, starts = expand_ranges(hits + 1 - np.minimum(gaps, span), hits + 1)
        overlap = (
            prefix_sums[hits.searchsorted(starts + span)]
            - prefix_sums[hits.searchsorted(starts)]
        )
        return starts[overlap >= self._least_share].tolist()


def _find_matching_indices(
    queries: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``sorted_values`` of all pairs of equal values."""
    return expand_ranges(
        sorted_values.searchsorted(queries),
        sorted_values.searchsorted(queries, "right"),
    )


class _FingerprintSearch:
    """Approximate search over item fingerprints, with one Hamming index per window size."""

    def __init__(self, items: list[_BenchmarkItem], config: MatchConfig):
        self._shingle_words = config.shingle_words
        self._parts, fingerprints_by_size, size = (
            defaultdict(list),
            defaultdict(list),
            0,
        )
        for item in sorted(items, key=lambda item: len(item.words)):
            if size < len(item.words) * (1 - config.size_slack):
                size = len(item.words)
            item_fingerprints = window_fingerprints(item.words, [size])[size]
            fingerprints_by_size[size].append(item_fingerprints)
            self._parts[size] += [
                (item, offset) for offset in range(len(item_fingerprints))
            ]
        self._indexes = {
            size: HammingIndex(np.concatenate(arrays), config.radius)
            for size, arrays in fingerprints_by_size.items()
        }

    def candidates(self, hashes: np.ndarray, words: Words) -> Iterator[tuple]:
        """Yield (text index, item, start offsets) from fingerprint matches within the radius."""
        starts = defaultdict(set)
        text_indices = words.text_numbers()
        for size, window_start, part_idx in self._near_windows(hashes):
            if text_indices[window_start] == text_indices[window_start + size - 1]:
                item, offset = self._parts[size][part_idx]
                starts[text_indices[window_start], item].add(window_start - offset)
        for text_idx, item in self._near_short_texts(hashes, words):
            starts[text_idx, item].add(int(words.offsets[text_idx]))
        return (
            (text_idx, item, offsets) for (text_idx, item), offsets in starts.items()
        )

    def _near_short_texts(
        self, hashes: np.ndarray, words: Words
    ) -> Iterator[tuple[int, _BenchmarkItem]]:
        """Yield (text index, item) for texts shorter than a window, using whole-text fingerprints."""
        counts = words.counts
        max_size = max(self._indexes, default=0)
        short_indices = np.flatnonzero(
            (counts >= self._shingle_words) & (counts < max_size)
        )
        text_fingerprints = np.zeros(len(counts), np.uint64)
        for count in np.unique(counts[short_indices]).tolist():
            group = short_indices[counts[short_indices] == count]
            group_hashes = hashes[words.offsets[group, None] + np.arange(count)].ravel()
            text_fingerprints[group] = window_fingerprints(group_hashes, [count])[
                count
            ][::count]
        for size, index in self._indexes.items():
            text_indices = short_indices[counts[short_indices] < size]
            for query_idx, part_idx in index.search(
                text_fingerprints[text_indices]
            ).tolist():
                yield text_indices[query_idx], self._parts[size][part_idx][0]

    def _near_windows(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        sizes = list(self._indexes)
        for batch_start in range(0, len(hashes) if sizes else 0, _WINDOW_BATCH_SIZE):
            batch = hashes[batch_start : batch_start + _WINDOW_BATCH_SIZE + max(sizes)]
            for size, fingerprints in window_fingerprints(batch, sizes).items():
                hits = self._indexes[size].search(fingerprints[:_WINDOW_BATCH_SIZE])
                yield from (
                    (size, batch_start + offset, part_idx)
                    for offset, part_idx in hits.tolist()
                )
