"""Toxicity scoring by k-nearest neighbours over labelled examples.

Texts are TF-IDF vectors over discriminative terms; with the full vocabulary, topic words would
outweigh a few insults. Terms too rare to be significant are kept at a lower weight if they occur
only in toxic examples. A block-max index finds the exact nearest neighbours by cosine similarity.
Their similarity-weighted votes are calibrated on leave-one-out predictions for the examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from watchfloor.functions.sql import named_aggregates, named
from watchfloor.llm.batches import (
    NOT_LETTERS_OR_DIGITS,
    Words,
    sizes_to_offsets,
    shingle_hashes,
    split_batches,
)
from watchfloor.llm.block_max import BlockMaxIndex
from watchfloor.llm.frames import with_computed_columns, bounded_sample
from watchfloor.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_to_parquet,
)

# G-test critical value, exceeded by chance for about one term in 100,000.
_G_TEST_THRESHOLD = 19.5
# Minimum effect size: in large samples, even an uninformative skew in common words is significant.
_MIN_FREQUENCY_RATIO = 2
# Most rare terms occur in toxic examples by chance, so all weigh less than a significant term.
_RARE_WEIGHT = 0.5
# Term roles: significant, rare (only in toxic examples) or refuted (also in one clean example).
# Refuted terms are used only in calibration, where leaving out that clean example makes them rare.
_TELLING, _RARE, _REFUTED = range(3)
# Prior weight on the clean label in every vote, which limits the influence of distant neighbours.
_PRIOR_WEIGHT = 0.25
_EVIDENCE_TYPE = "array<struct<example_id: bigint, toxic: int, cosine: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier whose size is bounded by the words in the examples :meth:`fit` samples.

    Term ids index into ``vocabulary`` (the significant terms) followed by ``rare_terms``.
    """

    vocabulary: pa.Array
    rare_terms: pa.Array
    term_weights: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        neighbours: int = 15,
        max_examples: int = 30_000,
    ) -> "ToxicityModel":
        """Fit on the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Null ids and labels are ignored, and an id with both labels is toxic. Exact and near
        duplicates with the same label count once. Without examples, every score is just below 0.5.

        Args:
            max_examples: Maximum number of labelled documents, sampled by a hash of the id.
                Document frequencies are always computed over all ``docs``.
        """
        examples, total_count, toxic_count = _sample_labelled_examples(
            docs, labels, max_examples
        )
        selected = _select_terms(examples, total_count, toxic_count)
        words = selected["term"].combine_chunks()
        roles, trust, loo_trust = (
            selected[name].to_numpy() for name in ("role", "trust", "trust_left")
        )
        rare_start, rare_end = roles.searchsorted([_RARE, _REFUTED])
        term_weights = trust * _inverse_document_frequencies(docs, words)
        vectorize = partial(
            _vectorize_texts, vocabulary=words, term_weights=term_weights
        )
        examples = materialize(
            with_computed_columns(
                examples, vectorize, "terms array<int>, weights array<double>", "text"
            )
            .drop("text")
            .withColumn("heaviest", expr("array_max(arrays_zip(weights, terms))"))
        )
        # Cluster examples into blocks by their top-weighted term to keep the block maxima tight.
        table = examples.orderBy(
            "heaviest.terms", "heaviest.weights", "doc_id", "terms"
        ).toArrow()
        ids_and_labels = (table[name].to_numpy() for name in ("doc_id", "toxic"))
        term_fields = (
            words[:rare_start],
            words[rare_start:rare_end],
            term_weights[:rare_end],
        )
        model = cls(
            *term_fields,
            _build_index(table, roles == _REFUTED),
            *ids_and_labels,
            neighbours,
        )
        return model._calibrated(examples, loo_trust / trust)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (probability of toxicity) and ``evidence`` (the neighbours) to ``docs``.

        A text that shares no term with any example, such as a null or empty one, gets no evidence
        and the calibrated score for a zero vote. Ties between neighbours break deterministically.
        Each input row, including duplicates, yields one row scored only on its text. Existing
        columns with either name are replaced, and empty input gives empty output.
        """
        return with_computed_columns(
            docs, self._scores, f"score double, evidence {_EVIDENCE_TYPE}", "text"
        )

    def _scores(self, texts: pa.Array) -> list:
        words = pa.concat_arrays([self.vocabulary, self.rare_terms])
        vectors = _iter_vectors(*_vectorize_texts(texts, words, self.term_weights))
        nearest = [self.index.top(*vector, self.neighbours) for vector in vectors]
        votes = np.array([self._vote(rows, cosines) for rows, cosines in nearest])
        rows, cosines = (np.concatenate(arrays) for arrays in zip(*nearest))
        evidence = pa.StructArray.from_arrays(
            [self.example_ids[rows], self.labels[rows], cosines],
            ["example_id", "toxic", "cosine"],
        )
        offsets = sizes_to_offsets(
            np.array([len(neighbour_rows) for neighbour_rows, _ in nearest])
        )
        scores = _logistic(self.intercept + self.slope * votes)
        return [scores, pa.ListArray.from_arrays(offsets, evidence)]

    def _vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Return the smoothed fraction of toxic neighbours, weighted by squared cosine."""
        weights = cosines**2
        return weights @ self.labels[rows] / (weights.sum() + _PRIOR_WEIGHT)

    def _calibrated(
        self, examples: DataFrame, loo_factors: np.ndarray
    ) -> "ToxicityModel":
        """Return a copy of the model calibrated on leave-one-out (LOO) votes.

        ``loo_factors`` is the fraction of each term's weight that remains after leaving out one
        toxic example containing it.
        """

        def leave_one_out_votes(
            terms: pa.Array, weights: pa.Array, ids: pa.Array, labels: pa.Array
        ) -> list:
            votes, vectors = [], _iter_vectors(terms, weights)
            for doc_id, toxic, (term_ids, vector) in zip(
                ids.to_numpy(), labels.to_numpy(), vectors
            ):
                vector = vector * loo_factors[term_ids] if toxic else vector
                vector = vector / (np.linalg.norm(vector) or 1)
                rows, cosines = self.index.top(term_ids, vector, self.neighbours + 1)
                others = np.flatnonzero(self.example_ids[rows] != doc_id)[
                    : self.neighbours
                ]
                votes.append(round(self._vote(rows[others], cosines[others]), 3))
            return [votes]

        input_cols = ("terms", "weights", "doc_id", "toxic")
        votes_df = with_computed_columns(
            examples, leave_one_out_votes, "vote double", *input_cols
        )
        bins = votes_df.groupBy("vote", "toxic").count().collect()
        intercept, slope = _fit_platt_scaling(
            *np.array(sorted(bins), float).reshape(-1, 3).T
        )
        return replace(self, intercept=intercept, slope=slope)


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, int, int]:
    """Return up to ``limit`` deduplicated labelled texts, with their total and toxic counts."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *named_aggregates(toxic="int(max(toxic))")
    )
    sampled_labels = bounded_sample(doc_labels, "doc_id", limit, doc_labels.count())
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = materialize_to_parquet(
        with_computed_columns(
            texts, _compute_minhashes, "family long", "text"
        ).withColumn(
            "row",
            expr(
                "struct(doc_id, xxhash64(text) AS digest, monotonically_increasing_id())"
            ),
        )
    )
    deduped_by_id = sample.groupBy("doc_id").agg(
        expr("min(struct(row, family, toxic)) AS first")
    )
    representatives, metrics = materialize_with_metrics(
        deduped_by_id.groupBy("first.family", "first.toxic").agg(
            F.min("first.row").alias("row")
        ),
        total="count(*)",
        toxic="count_if(toxic = 1)",
    )
    examples = sample.join(broadcast(representatives.select("row")), "row", "left_semi")
    return (
        examples.select("doc_id", "toxic", "text"),
        metrics["total"],
        metrics["toxic"],
    )


def _compute_minhashes(texts: pa.Array) -> list:
    """Return the MinHash of each text's five-word shingles, which near duplicates usually share."""
    words = Words.of(texts, NOT_LETTERS_OR_DIGITS)
    hashes_by_text = np.split(words.hashes(), words.offsets[1:-1])
    return [
        [
            shingle_hashes(hashes, min(5, len(hashes))).view(np.int64).min()
            for hashes in hashes_by_text
        ]
    ]


def _count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> tuple:
    """Return the vocabulary (by default from ``texts``) and arrays of text id, term id, count."""
    words = Words.of(texts, NOT_LETTERS_OR_DIGITS)
    vocabulary = words.vocabulary if vocabulary is None else vocabulary
    terms = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    packed_keys = ((words.text_numbers() << 32) + terms)[terms >= 0]
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    return vocabulary, unique_keys >> 32, unique_keys & (2**32 - 1), counts


def _select_terms(examples: DataFrame, total_count: int, toxic_count: int) -> pa.Table:
    """Return each selected ``term`` with its ``role`` and weight factor ``trust``, sorted by role.

    Significant terms are much more frequent under one label and pass the G-test. For other terms,
    ``trust`` grows as their toxic document count approaches significance. ``trust_left`` is the
    same factor with one toxic document left out.
    """

    def count_docs_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vocabulary, text_ids, terms, _ = _count_terms(batch["text"])
            bins = batch["toxic"].to_numpy()[text_ids] * len(vocabulary) + terms
            clean_freq, toxic_freq = np.bincount(
                bins, minlength=2 * len(vocabulary)
            ).reshape(2, -1)
            yield pa.record_batch(
                {"term": vocabulary, "bad": toxic_freq, "good": clean_freq}
            )

    def g_statistic(toxic_freq: str, clean_freq: str) -> str:
        doc_freq = f"({toxic_freq} + {clean_freq})"
        cells = [
            (count, f"({margin}) * {size}D / {max(total_count, 1)}")
            for freq, size in (
                (toxic_freq, toxic_count),
                (clean_freq, total_count - toxic_count),
            )
            for count, margin in (
                (freq, doc_freq),
                (f"({size} - {freq})", f"{total_count} - {doc_freq}"),
            )
        ]
        terms = " + ".join(
            f"if({n} > 0, {n} * ln({n} / ({expected})), 0)" for n, expected in cells
        )
        return f"2 * ({terms})"

    def trust_expr(toxic_freq: str) -> str:
        g_ratio = f"least(1, {g_statistic(toxic_freq, '0')} / {_G_TEST_THRESHOLD})"
        return f"if(role = {_TELLING}, 1, {_RARE_WEIGHT} * pow({g_ratio}, 2))"

    rates = f"bad * {total_count - toxic_count}L, good * {toxic_count}L"
    role = f"""CASE
        WHEN greatest({rates}) >= {_MIN_FREQUENCY_RATIO} * least({rates})
            AND {g_statistic("bad", "good")} >= {_G_TEST_THRESHOLD} THEN {_TELLING}
        WHEN bad > 0 AND good = 0 THEN {_RARE}
        WHEN bad > 0 AND good = 1 THEN {_REFUTED} END"""
    selected = (
        examples.mapInArrow(count_docs_by_label, "term string, bad long, good long")
        .groupBy("term")
        .agg(*named_aggregates(bad="sum(bad)", good="sum(good)"))
        .selectExpr("*", f"{role} AS role")
        .selectExpr(
            "term",
            "role",
            *named(trust=trust_expr("bad"), trust_left=trust_expr("(bad - 1)")),
        )
        .filter("role IS NOT NULL AND trust > 0")
    )
    return selected.toArrow().sort_by([("role", "ascending"), ("term", "ascending")])


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents. A trailing sentinel term counts the documents."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in split_batches(batches):
            _, _, terms, _ = _count_terms(batch["text"], vocabulary)
            doc_freqs += np.append(
                np.bincount(terms, minlength=len(vocabulary)), len(batch)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_docs, "term long, holders long"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    terms, counts = partial_counts.groupBy("term").sum("holders").toArrow().columns
    doc_freqs[terms.to_numpy()] = counts.to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _vectorize_texts(
    texts: pa.Array, vocabulary: pa.Array, term_weights: np.ndarray
) -> list[pa.Array]:
    """Return each text's term ids and L2-normalized weights, (1 + ln count) x term weight."""
    _, text_ids, terms, counts = _count_terms(texts, vocabulary)
    weights = (1 + np.log(counts)) * term_weights[terms]
    weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
    offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    return [
        pa.ListArray.from_arrays(offsets, flat)
        for flat in (terms.astype(np.int32), weights)
    ]


def _iter_vectors(
    terms: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    split_points = np.cumsum(terms.value_lengths().to_numpy())[:-1]
    return zip(
        *(
            np.split(lists.flatten().to_numpy(), split_points)
            for lists in (terms, weights)
        )
    )


def _build_index(examples: pa.Table, is_refuted: np.ndarray) -> BlockMaxIndex:
    """Index the example vectors, L2-normalized over their non-refuted terms.

    Each refuted term is normalized as if it were the only one added to the vector.
    """
    lists = [examples[name].combine_chunks() for name in ("terms", "weights")]
    rows = pc.list_parent_indices(lists[0]).to_numpy()
    terms, weights = (values.flatten().to_numpy() for values in lists)
    sq_norms = (
        np.bincount(rows, weights**2 * ~is_refuted[terms])[rows]
        + weights**2 * is_refuted[terms]
    )
    return BlockMaxIndex(rows, terms, weights / np.sqrt(sq_norms), len(is_refuted))


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope of a logistic regression on votes, using damped Newton steps.

    A weak prior favours clean and keeps both coefficients finite under perfect separation.
    """
    features = np.column_stack([np.ones(len(votes)), votes])
    prior, penalty = np.array([-0.01, 0.0]), 0.01
    coefs = prior.copy()
    for _ in range(200):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (counts * (probs - labels)) + penalty * (coefs - prior)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
