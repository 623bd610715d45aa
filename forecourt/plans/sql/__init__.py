"""DuckDB SQL equivalents of the jobs whose results are exactly defined.

Each file is named after the result it computes and references the stored tables by name. A
``-- uses: a, b`` line declares dependencies on other files and makes their results available as tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the named statement, with its transitive dependencies as common table expressions."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> Iterator[str]:
    for line in re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE):
        for dependency in line.split(", "):
            yield from _resolve_dependencies(dependency)
    yield name
