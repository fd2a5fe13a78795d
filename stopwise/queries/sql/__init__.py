"""Reference implementations of the core queries in DuckDB SQL, which the tests use to validate the Spark results.

Each file defines one relation. It may read the archive's tables and other files' relations by name.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def load_relations() -> dict[str, str]:
    """Return the SQL text of each file, keyed by relation name."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def build_statement(name: str) -> str:
    """Build a single statement that computes a relation from the archive's tables, with its dependencies as CTEs."""
    queries = load_relations()
    deps = {}
    pending = [name]
    while pending:
        relation = pending.pop()
        deps[relation] = sorted(
            queries.keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", queries[relation]))
        )
        pending += [dep for dep in deps[relation] if dep not in deps]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{queries[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
