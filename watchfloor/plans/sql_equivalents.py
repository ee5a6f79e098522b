"""DuckDB reference queries that compute plan results independently of Spark.

Each ``<name>.sql`` next to a plan is a single SELECT over the landing tables. It can declare
dependencies on other queries with a ``-- uses: a, b`` header line. ``{a with b = c}`` expands to
query ``a`` with its input ``b`` replaced by ``c``. The queries favor readability, using window
functions and nested loops, and are not intended for large datasets.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_VARIANT_PATTERN = re.compile(r"\{(\w+) with (\w+) = (\w+)\}")


class SqlEquivalents:
    """A registry of the SQL queries in this package and any ``extra_dirs``, keyed by name."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            file.stem: file.read_text(encoding="utf-8")
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str, **overrides: str) -> str:
        """Build a self-contained SQL statement that includes all its dependencies as CTEs."""
        sql_by_name = self._texts | {
            cte_name: f"FROM {replacement}\n"
            for cte_name, replacement in overrides.items()
        }

        def expand_variant(match: re.Match) -> str:
            return f"({self.statement(match[1], **{match[2]: match[3]})})"

        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{_VARIANT_PATTERN.sub(expand_variant, sql_by_name[cte_name])})"
            for cte_name in dict.fromkeys(
                [*overrides, *_resolve_dependencies(name, sql_by_name)]
            )
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by ``name``."""
    dependencies = (
        cte_name
        for line in _USES_PATTERN.findall(sql_by_name[name])
        for cte_name in line.split(", ")
    )
    return [
        *dict.fromkeys(
            cte_name
            for dependency in dependencies
            for cte_name in _resolve_dependencies(dependency, sql_by_name)
        ),
        name,
    ]
