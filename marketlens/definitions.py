"""Reference SQL definitions for queries whose results can be specified exactly.

Each definition is a DuckDB `.sql` file next to its Spark implementation. They favour clarity over
speed, and the tests validate the Spark jobs against them. A file declares its dependencies on other
definitions with a `-- uses: first, second` line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def build_definition_sql(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build a self-contained SQL query over the raw tables, also searching `extra_dirs` for definitions."""
    files = {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    queries, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = files[current].read_text(encoding="utf-8")
        deps[current] = [
            dep
            for line in _USES_PATTERN.findall(queries[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[current] if dep not in queries]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{queries[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
