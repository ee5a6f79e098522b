"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "doc row _salt count score fingerprint words key keys matches found ids others shard lane"
    " N_LINES size rank host a.b"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "É é x y 😀 \x00", "z" * 70_000]


def random_words(num_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
