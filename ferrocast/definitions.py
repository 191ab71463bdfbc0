"""Reference DuckDB SQL defining each job's expected output under the default settings.

Each statement lives in the ``sql`` directory of its job's package. They favour clarity over speed,
and the tests compare the Spark jobs against them. A first line of ``-- uses: a, b`` declares
dependencies on other statements. Input tables must be registered as views with the same names.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> Collection[str]:
    """Return the names of all SQL statements."""
    return _load_statements().keys()


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    all_deps = [
        dep
        for direct_dep in direct_deps
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))


def build_sql(name: str) -> str:
    """Build a self-contained query for a statement, with its dependencies as CTEs.

    A statement may also inline another with ``{{name}}``, to evaluate it against tables it has redefined.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    for statement_name in names():
        placeholder = "{{" + statement_name + "}}"
        if placeholder in ctes:
            ctes = ctes.replace(placeholder, build_sql(statement_name))
    return f"WITH {ctes}\nSELECT * FROM {name}"
