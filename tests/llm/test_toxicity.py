"""Tests for toxicity scoring: exact search, held-out accuracy and calibration."""

import random

import numpy as np
import pytest

from tests.llm.corpora import random_words
from watchfloor.llm.block_max import BlockMaxIndex
from watchfloor.llm.queries import toxicity_scores
from watchfloor.llm.toxicity import ToxicityModel

LABEL_SCHEMA = "doc_id long, toxic int"
# Fictional insults used as toxic terms in the tests.
INSULTS = ["grobnik", "snarvel", "plonker"]


def make_labelled_texts(count: int) -> list[tuple[str, int]]:
    def make_text(seed: int) -> str:
        insults = random.Random(seed).sample(INSULTS, 2 * (seed % 4 == 0))
        return " ".join([*random_words(60, seed, 900), *insults])

    return [(make_text(seed), int(seed % 4 == 0)) for seed in range(count)]


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.08)
    vectors = vectors[np.argsort(vectors.argmax(axis=1))].astype(float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], 40, block_rows=16)
    scored_blocks = []

    def score_spy(blocks, terms, weights, original_score=index._score):
        scored_blocks.extend(blocks)
        return original_score(blocks, terms, weights)

    monkeypatch.setattr(index, "_score", score_spy)
    for query in vectors[::15]:
        scores = (vectors @ query).round(9)
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        top_rows, top_scores = index.top(np.flatnonzero(query), query[query > 0], 7)
        assert top_rows.tolist() == expected_rows and top_scores == pytest.approx(
            scores[expected_rows]
        )
    assert len(scored_blocks) < 0.5 * 200 * 3000 / 16


def test_vocabulary_excludes_weakly_correlated_common_word(spark):
    labels_df = spark.range(4000).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    text_expr = "concat_ws(' ', doc_id, if(toxic = 1, 'grobnik', ''), if(doc_id % 20 < 13, 'the', ''))"
    model = ToxicityModel.fit(
        labels_df.selectExpr("doc_id", f"{text_expr} AS text"), labels_df
    )
    assert model.vocabulary.to_pylist() == ["grobnik"]


def test_vocabulary_includes_all_significant_terms(spark):
    labels_df = spark.range(40).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    words_expr = (
        "transform(sequence(1, 1500), n -> concat('w', toxic, 'x', n, ' ', doc_id))"
    )
    model = ToxicityModel.fit(
        labels_df.selectExpr("doc_id", f"concat_ws(' ', {words_expr}) AS text"),
        labels_df,
    )
    assert len(model.vocabulary) == 3000
