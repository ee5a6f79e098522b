"""Substring joins between a text column and a table of names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from watchfloor.functions.sql import array_of, literal
from watchfloor.functions.text import null_if_empty
from watchfloor.operators.lookup import LookupTable


class NameIndex:
    """An index of rows by name for case-insensitive substring matching.

    Each text is split into distinct character n-grams for every indexed name length, and these are
    equi-joined to the names. The cost scales with the texts rather than with texts times names.
    Null and empty names never match.
    """

    def __init__(self, rows: DataFrame, name: str):
        self._names = LookupTable.of(
            rows.selectExpr("*", f"lower({null_if_empty(name)}) AS _piece"),
            lengths="collect_set(length(_piece))",
        )

    @property
    def rows(self) -> DataFrame:
        """The indexed rows, already materialized."""
        return self._names.rows.drop("_piece")

    def join(
        self,
        df: DataFrame,
        text_col: str,
        on: Sequence[str] = (),
        whole_words: bool = False,
    ) -> DataFrame:
        """Join each row of ``df`` to the indexed rows whose name occurs in ``text_col``.

        Args:
            on: Additional equi-join keys.
            whole_words: Reject matches adjacent to an ASCII letter, digit or underscore.
        """
        left_boundary, right_boundary = (
            (r"(?<!\w)", r"(?!\w)") if whole_words else ("", "")
        )
        # The lookahead captures overlapping n-grams, which must not start inside a surrogate pair.
        patterns = (
            literal(
                rf"(?s){left_boundary}(?=([^\uDC00-\uDFFF].{{{length - 1}}}){right_boundary})"
            )
            for length in sorted(self._names.figures["lengths"]) or [1]
        )
        ngrams_df = df.selectExpr(
            "*", f"explode({array_of(patterns)}) AS _pattern"
        ).selectExpr(
            "* EXCEPT (_pattern)",
            f"explode(array_distinct(regexp_extract_all(lower({text_col}), _pattern, 1))) AS _piece",
        )
        return self._names.join(ngrams_df, [*on, "_piece"]).drop("_piece")
