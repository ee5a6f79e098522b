"""Exact substring deduplication of long passages using seed-and-extend matching.

Winnowing assigns an anchor to every window of ``min_words`` words: its ``seed_words``-word shingle
with the minimum hash. Equal windows have equal anchors, so documents are joined on anchors only,
about one per fourteen words. Each anchor occurrence is extended in both directions within its
context (the ``reach`` column), the span of the windows that selected it. Matches from neighbouring
anchors are then merged into maximal repeats. Occurrences with identical contexts, as in copied
text, match in full and are reduced to one representative; distinct contexts are compared word by
word.

At boilerplate boundaries, an anchor has too many distinct contexts to compare pairwise. In that
case each full window around it is hashed instead, and any duplicate window is a repeat.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, collect_set, struct

from watchfloor.functions.sql import literal, named_aggregates, named
from watchfloor.llm.batches import (
    Words,
    iter_equal_runs,
    sizes_to_offsets,
    shingle_hashes,
    split_batches,
    to_utf8_bytes,
)
from watchfloor.llm.frames import (
    DOCUMENT_KEY,
    with_computed_columns,
    find_duplicate_rows,
    salted_join,
    with_group_totals,
)
from watchfloor.storage.scratch import materialize_to_parquet

_WORDS_SQL = f"regexp_extract_all(text, {literal(r'[^\x20\x09-\x0D]+')}, 0)"
_SPAN_COLUMNS = ("doc", "start", "stop")
_OCCURRENCE_BATCH_SIZE = 8192


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, seed_words: int = 8, max_contexts: int = 128
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Repeats are detected on
    the original input, and all occurrences are removed, including overlaps within a document.

    Returns ``doc_id``, ``text`` (the remaining words, joined by a space), ``n_words``,
    ``n_removed`` and ``repeats`` (the maximal removed word ranges, with exclusive ``stop``) per row.
    Null text is treated as empty. Each row is a separate document regardless of its id, so duplicate
    rows count as repeats. Other columns are ignored. Empty input returns no rows.

    Args:
        seed_words: Anchor length in words. Affects performance only.
        max_contexts: Maximum number of distinct contexts per anchor to compare pairwise. Anchors
            with more fall back to counting duplicate windows. Affects performance only.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must lie from 1 to min_words")
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
    span_schema = (
        f"doc {texts.schema['doc'].dataType.simpleString()}, start int, stop int"
    )
    length_kwargs = {"min_words": min_words, "seed_words": seed_words}

    winnow = partial(_winnow, **length_kwargs)
    anchors = materialize_to_parquet(
        texts.mapInArrow(winnow, f"{span_schema}, lead int, anchor long, reach long")
    )
    seeds = materialize_to_parquet(
        with_group_totals(anchors, ["anchor"], "doc, start", "shared > 1", shared="1")
    )
    contexts = materialize_to_parquet(
        seeds.groupBy("anchor", "reach")
        .agg(
            *named_aggregates(
                copies="count(*)", first="min(struct(doc, start, stop, lead))"
            )
        )
        .select("anchor", "reach", "copies", "first.*")
    )
    duplicate_keys = contexts.filter("copies > 1").select("anchor", "reach")
    full_matches = materialize_to_parquet(
        salted_join(seeds, duplicate_keys, duplicate_keys.columns, "doc, start").select(
            *_SPAN_COLUMNS
        )
    )
    candidates = materialize_to_parquet(
        with_group_totals(contexts, ["anchor"], "reach", "partners > 1", partners="1")
    )

    occurrence_expr = "struct(doc, start, lead, concat_ws(' ', words) AS text)"
    extended_matches = (
        _with_passages(candidates.filter(f"partners <= {max_contexts}"), texts)
        .groupBy("anchor")
        .agg(*named_aggregates(group=f"collect_set({occurrence_expr})"))
        .select("group")
        .mapInArrow(partial(_extend_seed_matches, **length_kwargs), span_schema)
    )
    skewed_passages = _with_passages(
        candidates.filter(f"partners > {max_contexts}"), texts
    )
    matches = (
        full_matches.union(extended_matches)
        .union(_find_duplicate_windows(skewed_passages, min_words))
        .groupBy("doc")
    )
    matches_by_doc = matches.agg(collect_set(struct("start", "stop")).alias("matches"))
    return with_computed_columns(
        texts.join(matches_by_doc.hint("shuffle_hash"), "doc", "left"),
        _remove_matched_spans,
        "text string, n_words long, n_removed long, repeats array<struct<start: int, stop: int>>",
        "text",
        "matches",
    ).select("doc.doc_id", "text", "n_words", "n_removed", "repeats")


def _winnow(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor, its context's range and hash, and its offset in that context (``lead``)."""
    seeds_per_window = min_words - seed_words + 1
    position_mask = np.uint64(2**32 - 1)
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        hashes = words.hashes()
        seed_hashes, window_hashes = (
            shingle_hashes(hashes, size) for size in (seed_words, min_words)
        )
        # Pack the position into the low bits so the sliding minimum also gives the argmin.
        minima = (seed_hashes & ~position_mask) | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        width = 1
        while width < seeds_per_window:
            step = min(width, seeds_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        text_indices = words.text_numbers()
        windows = np.flatnonzero(
            text_indices[: len(minima)] == text_indices[min_words - 1 :]
        )
        anchor_positions = (minima[windows] & position_mask).astype(np.int64)
        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        starts = windows[run_starts]
        run_lengths = np.diff(run_starts, append=len(windows))
        # A context's first and last windows overlap, so together they identify the whole context.
        context_keys = np.column_stack(
            [
                window_hashes[starts],
                window_hashes[starts + run_lengths - 1],
                run_lengths.view(np.uint64),
            ]
        )
        relative_starts = starts - words.offsets[text_indices[starts]]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(text_indices[starts]),
                "start": relative_starts.astype(np.int32),
                "stop": (relative_starts + run_lengths - 1 + min_words).astype(
                    np.int32
                ),
                "lead": (anchor_positions[run_starts] - starts).astype(np.int32),
                "anchor": seed_hashes[anchor_positions[run_starts]].view(np.int64),
                "reach": shingle_hashes(context_keys.ravel(), 3)[::3].view(np.int64),
            }
        )


def _with_passages(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the context ``words`` to each seed, splitting each text only once for all its seeds."""
    seed_struct = struct("anchor", "lead", "start", "stop")
    seeds_by_doc = seeds.groupBy("doc").agg(collect_list(seed_struct).alias("seeds"))
    return texts.join(seeds_by_doc.hint("shuffle_hash"), "doc").selectExpr(
        "doc",
        f"""inline(transform(array({_WORDS_SQL}), words -> transform(seeds, seed -> struct(
                seed.anchor AS anchor, seed.lead AS lead, seed.start AS start,
                slice(words, seed.start + 1, seed.stop - seed.start) AS words)))[0])""",
    )


def _extend_seed_matches(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word range covered by matches of at least ``min_words`` for each anchor occurrence."""
    max_extension = min_words - seed_words
    for batch in batches:
        sizes = batch["group"].value_lengths().to_numpy()
        for chunk in iter_equal_runs(
            sizes_to_offsets(sizes)[:-1] // _OCCURRENCE_BATCH_SIZE
        ):
            doc, start, lead, text = batch["group"][chunk].flatten().flatten()
            matrix = _build_alignment_matrix(
                Words.of(text),
                max_extension - lead.to_numpy(),
                max_extension + min_words,
            )
            before, after = _longest_matches(
                matrix, sizes[chunk], max_extension, min_words
            )
            anchor_positions = start.to_numpy() + lead.to_numpy()
            spans = {
                "doc": doc,
                "start": anchor_positions - before,
                "stop": anchor_positions + after,
            }
            yield pa.record_batch(spans).filter(after > 0)


def _build_alignment_matrix(
    words: Words, left_padding: np.ndarray, width: int
) -> np.ndarray:
    """Build one row of word codes per text, padded with a sentinel that matches no other row."""
    rows = words.text_numbers()
    matrix = np.repeat(
        -1 - np.arange(len(left_padding), dtype=np.int32)[:, None], width, axis=1
    )
    matrix[rows, np.arange(len(rows)) + (left_padding - words.offsets[:-1])[rows]] = (
        words.codes
    )
    return matrix


def _longest_matches(
    matrix: np.ndarray, group_sizes: np.ndarray, anchor_col: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's longest match lengths before ``anchor_col`` and from it onwards.

    Only matches of at least ``min_words`` with another row in the same group count.
    """
    before, after = np.zeros((2, len(matrix)), np.int32)
    lengths = (matrix >= 0).sum(axis=1)
    group_end = np.repeat(sizes_to_offsets(group_sizes)[1:], group_sizes)
    rows = np.arange(len(matrix))
    for offset in count(1):
        rows = rows[rows + offset < group_end[rows]]
        if not len(rows):
            return before, after
        can_extend = before + after < lengths
        pairs = rows[can_extend[rows] | can_extend[rows + offset]]
        is_equal = matrix[pairs] == matrix[pairs + offset]
        left_lengths = np.logical_and.accumulate(
            is_equal[:, :anchor_col][:, ::-1], axis=1
        ).sum(axis=1)
        right_lengths = np.logical_and.accumulate(is_equal[:, anchor_col:], axis=1).sum(
            axis=1
        )
        is_match = left_lengths + right_lengths >= min_words
        for matched_rows in (pairs[is_match], pairs[is_match] + offset):
            before[matched_rows] = np.maximum(
                before[matched_rows], left_lengths[is_match]
            )
            after[matched_rows] = np.maximum(
                after[matched_rows], right_lengths[is_match]
            )


def _find_duplicate_windows(passages: DataFrame, min_words: int) -> DataFrame:
    """Return the word ranges of windows whose 128-bit digest occurs more than once."""
    windows = passages.selectExpr(
        "doc",
        f"""inline(transform(sequence(0, size(words) - {min_words}), skip -> struct(
                start + skip AS start,
                unhex(md5(concat_ws(' ', slice(words, skip + 1, {min_words})))) AS digest)))""",
    )
    duplicates = find_duplicate_rows(windows, "digest", "doc, start")
    return duplicates.selectExpr("doc", "start", *named(stop=f"start + {min_words}"))


def _remove_matched_spans(texts: pa.Array, matches: pa.Array) -> list[tuple]:
    """Merge each text's overlapping or adjacent matches, and remove the words they cover."""
    starts, stops = (field.to_numpy().tolist() for field in matches.flatten().flatten())
    offsets = sizes_to_offsets(matches.value_lengths().fill_null(0).to_numpy())
    results = []
    for text, start_offset, end_offset in zip(
        to_utf8_bytes(texts), offsets, offsets[1:]
    ):
        words = text.split()
        kept_words = []
        repeats = []
        cursor = 0
        for start, stop in sorted(
            zip(starts[start_offset:end_offset], stops[start_offset:end_offset])
        ):
            if repeats and start <= cursor:
                start = repeats.pop()[0]
            kept_words += words[cursor:start]
            cursor = max(cursor, stop)
            repeats.append((start, cursor))
        kept_words += words[cursor:]
        results.append(
            (b" ".join(kept_words), len(words), len(words) - len(kept_words), repeats)
        )
    return list(zip(*results))
