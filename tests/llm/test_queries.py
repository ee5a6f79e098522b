"""Tests for query plans, and for query results against DuckDB where equivalent SQL exists."""

import pytest
from watchfloor.llm import queries


@pytest.mark.parametrize(
    "query", [queries.frequent_lines, queries.benchmark_contamination]
)
def test_small_index_lookup_does_not_shuffle_documents(spark, samples, capsys, query):
    query(spark, str(samples / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
