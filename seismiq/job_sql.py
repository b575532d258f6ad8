"""SQL statements of what some jobs return, runnable on any SQL engine.

Each ``<name>.sql`` file beside a job module states, in plain SQL over the
input tables (registered as views under their table names), the rows the job
of that name returns with its default parameters.  They document the
semantics and let the test-suite check the Spark plans against a second
engine.  ``{slice}``, ``{records}``, ``{revisions}``, ``{features}`` and ``{cursor}``
stand for shared common table expressions: the dashboard slice, the decoded
topic records, the revisions of each event, the snapshot features and the
per-feed cursor.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = [Path(__file__).parent / "plans"]


def _read(name: str) -> str | None:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p.read_text()
    return None


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def job_sql(name: str) -> str | None:
    """The SQL text for a job name, with shared fragments filled in; None if there is none."""
    sql = _read(name)
    if sql is None:
        return None
    for fragment in ("slice", "records", "revisions", "features", "cursor"):
        marker = "{" + fragment + "}"
        if marker in sql:
            sql = sql.replace(marker, _strip_comments(_read("_" + fragment)).strip())
    return sql


def available() -> list[str]:
    names = []
    for d in _DIRS:
        names += [p.stem for p in sorted(d.glob("*.sql")) if not p.stem.startswith("_")]
    return names
