"""Ready-to-run jobs over a graph folder.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables
``node_deliveries``, ``edge_deliveries``, ``graph_nodes``, ``graph_edges``,
``write_outbox``, ``write_acks`` and ``delete_requests`` as ``<name>.parquet``, and
returns a DataFrame. Jobs that write tables put them in a fresh run folder under the
session's shared folder (see ``graphsync.sources.sinks.shared_root``).

Where a job's result can be stated in SQL, a ``<job>.sql`` file in this folder holds
that statement, written for DuckDB over views named after the tables; the tests compare
the job with it. Shared steps live in ``_<step>.sql`` files; a statement names the steps
it builds on in a first line ``-- with: step, step``, and ``reference_sql`` turns them
into common table expressions in dependency order.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _parts(text: str) -> tuple[list, str]:
    lines = text.splitlines()
    deps = []
    if lines and lines[0].startswith("-- with:"):
        deps = [d.strip() for d in lines[0][len("-- with:"):].split(",") if d.strip()]
    return deps, text


def _collect(name: str, order: list, seen: set) -> None:
    if name in seen:
        return
    seen.add(name)
    deps, _ = _parts((_SQL_DIR / f"_{name}.sql").read_text())
    for d in deps:
        _collect(d, order, seen)
    order.append(name)


def reference_sql(name: str) -> str | None:
    """The SQL statement stating what job ``name`` returns, or None when there is none."""
    p = _SQL_DIR / f"{name}.sql"
    if not p.exists():
        return None
    deps, body = _parts(p.read_text())
    order: list = []
    seen: set = set()
    for d in deps:
        _collect(d, order, seen)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{(_SQL_DIR / f'_{d}.sql').read_text()}\n)" for d in order)
    statement = "\n".join(line for line in body.splitlines() if not line.startswith("--")).lstrip()
    if statement[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{statement[5:]}"
    return f"WITH {ctes}\n{statement}"


def reference_sql_all() -> dict:
    """All reference statements by job name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(_SQL_DIR.glob("[!_]*.sql"))}
