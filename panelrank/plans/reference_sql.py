"""Loader for the reference SQL files beside the plans (DuckDB dialect).

Each ``sql/<name>.sql`` states what one query returns, over the landed tables
registered as views under their names.  A file may start with
``-- uses: a, b`` to build on other files, which are prepended as CTEs.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _raw(name).splitlines()[0] if _raw(name) else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """The full SQL of ``name`` with its dependencies as CTEs."""
    chain = _order(name, [])
    deps = [d for d in chain if d != name]

    def body(n: str) -> str:
        lines = [ln for ln in _raw(n).splitlines() if not ln.startswith("-- uses:")]
        return "\n".join(lines).strip().rstrip(";")

    if not deps:
        return body(name)
    ctes = ",\n".join(f"{d} AS (\n{body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body(name)}\n)"


def reference_queries() -> dict[str, str]:
    """All reference SQL files, by query name (files starting with ``_`` are helpers)."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
