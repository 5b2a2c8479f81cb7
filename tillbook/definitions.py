"""Reference SQL (DuckDB dialect) that defines each query's expected result, for validating the Spark plans.

Each statement is stored in the `sql` directory next to its query and reads the source tables by name. It is
written for clarity rather than scale, with correlated subqueries and plain range joins, so that it is independent
of the plan it validates. A `-- uses: a, b` line declares dependencies on the results of other statements.
`{{a}}` inlines another statement in full, which then resolves any tables redefined in the enclosing scope.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_definition_names() -> list[str]:
    """Return the names of all SQL statements, including those used only as dependencies."""
    return sorted(_files())


def build_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions."""
    files = _files() | {
        path.stem: path for directory in extra_dirs for path in directory.glob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in (
            dependency
            for line in _USES_PATTERN.findall(sql)
            for dependency in line.split(", ")
        ):
            if dependency not in statements:
                add_cte(dependency)
        statements[cte_name] = _PLACEHOLDER_PATTERN.sub(
            lambda match: build_sql(match[1], *extra_dirs), sql
        )

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
