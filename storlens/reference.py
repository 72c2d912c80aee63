"""Reference statements of what queries return, as plain SQL text.

Some jobs have a second, declarative statement of their result written as
SQL over the landed tables (``scan_runs``, ``fs_entries``, ...), kept in
``.sql`` files beside the job's code. Statements that report on the snapshot
inventory continue the shared ``snapshot_inventory.sql`` chain of CTEs. The
tests run these statements with an embedded SQL engine and compare them
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_PLANS = Path(__file__).parent / "plans"


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8")


def snapshot_prefix() -> str:
    """The CTE chain that defines ``snapshot`` and its intermediate steps."""
    return _read(_PLANS / "snapshot_inventory.sql")


def statement(folder: Path, name: str) -> str:
    """The full statement stored as ``<folder>/<name>.sql``.

    A file whose first statement line starts with ``SELECT`` or ``,`` reads
    from the snapshot chain, which is prepended.
    """
    text = _read(folder / f"{name}.sql")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    head = body.lstrip()
    chained = folder.name == "sql" and folder.parent.name == "plans"
    if chained and (head.upper().startswith("SELECT") or head.startswith(",")):
        return snapshot_prefix() + "\n" + body
    return body
