"""Reference SQL of the tables and queries, for differential tests in DuckDB.

Each ``.sql`` file beside the code that computes a table states that table in
plain SQL over the landed tables and other such tables.  Its first line names
the tables it reads (``-- needs: a, b``); :func:`reference_sql` chains a table's
file with everything it needs into one ``WITH`` statement, so the landed tables
only have to be registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_SQL_DIRS = ("operators", "plans", "sources", "streaming")

# Landed tables: registered by the caller, never defined by a file.
LANDED = (
    "air_samples", "annual_summaries", "monitor_sites", "param_codes", "tox_factors",
    "ppbc_species",
)


def sql_path(name: str) -> Path | None:
    """The ``.sql`` file of a table or query, or None when it has none."""
    for d in _SQL_DIRS:
        p = _PACKAGE / d / f"{name}.sql"
        if p.exists():
            return p
    return None


def _read(name: str) -> tuple[list[str], str]:
    path = sql_path(name)
    if path is None:
        raise KeyError(f"no reference SQL for {name}")
    text = path.read_text()
    first, _, body = text.partition("\n")
    needs = []
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    else:
        body = text
    return needs, body.strip().rstrip(";")


def available() -> list[str]:
    """Names that have a reference SQL file."""
    names = set()
    for d in _SQL_DIRS:
        names.update(p.stem for p in (_PACKAGE / d).glob("*.sql"))
    return sorted(names)


def reference_sql(name: str) -> str:
    """One self-contained statement computing ``name`` from the landed tables."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen or n in LANDED:
            return
        seen.add(n)
        for dep in _read(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{_read(n)[1]}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"
