"""Race analyses as functions from DataFrames to a DataFrame.

Many analyses have a reference statement of their result in DuckDB SQL, kept
beside the code as ``<query>.sql``; tests compare the Spark plan with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of a query, or None when it has none."""
    for package in ("paddock.plans", "paddock.streaming"):
        f = resources.files(package).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def reference_sql_names() -> list[str]:
    names = []
    for package in ("paddock.plans", "paddock.streaming"):
        names += [p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
