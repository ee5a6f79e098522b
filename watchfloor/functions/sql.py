"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

LiteralValue = str | int | float | datetime | None


def literal(value: LiteralValue) -> str:
    """Format ``value`` as a SQL literal. Naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case str():
            # Spark applies variable substitution to "${name}" even inside string literals.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
        case datetime():
            return (
                f"TIMESTAMP '{value.replace(tzinfo=value.tzinfo or UTC).isoformat()}'"
            )
        case float():
            return f"{value!r}D"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def named(**expressions: str) -> list[str]:
    """Alias each expression with its keyword name, for use in ``selectExpr``."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def named_aggregates(**aggregates: str) -> list[Column]:
    """Alias each aggregate with its keyword name, for use in ``agg`` or ``observe``."""
    return [expr(sql) for sql in named(**aggregates)]


def struct_of(**fields: str) -> str:
    """Build a named struct from the given field expressions."""
    return f"named_struct({_format_key_value_args(fields)})"


def map_of(**entries: str) -> str:
    """Build a map with the keyword names as keys and the expressions as values."""
    return f"map({_format_key_value_args(entries)})"


def array_of(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def is_in(value: str, choices: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def between(value: str, low: LiteralValue, high: LiteralValue) -> str:
    """Check whether ``value`` is between ``low`` and ``high``, inclusive."""
    return f"({value} >= {literal(low)} AND {value} <= {literal(high)})"


def case_of(
    value: str, branches: Mapping[LiteralValue, str], otherwise: str = "NULL"
) -> str:
    """Build a simple ``CASE`` that maps ``value`` to an expression in ``branches``."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {sql}" for key, sql in branches.items()
    )
    return f"CASE {value} {when_clauses} ELSE {otherwise} END"


def recode(
    value: str,
    mapping: Mapping[LiteralValue, LiteralValue],
    otherwise: LiteralValue = None,
) -> str:
    """Build a simple ``CASE`` that maps ``value`` to a literal in ``mapping``."""
    return case_of(
        value,
        {key: literal(result) for key, result in mapping.items()},
        literal(otherwise),
    )


def case_when(
    conditions: Mapping[str, LiteralValue], otherwise: LiteralValue = None
) -> str:
    """Build a ``CASE WHEN`` that returns the literal for the first true condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(value)}"
        for condition, value in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {literal(otherwise)} END"


def nulls_last(*values: str) -> str:
    """Build a ``min_by`` sort key that orders by ``values`` ascending, with nulls last."""
    return f"struct({', '.join(f'{value} IS NULL, {value}' for value in values)})"


def _format_key_value_args(entries: Mapping[str, str]) -> str:
    return ", ".join(f"{literal(name)}, {sql}" for name, sql in entries.items())
