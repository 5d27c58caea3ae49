"""Reference SQL for jobs whose result plain SQL can state.

Each statement sits in a ``sql/<job>.sql`` file beside the code of its job and reads
the raw input tables as views under their own names. Tests run it on DuckDB and
compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = (_PACKAGE / "sources" / "sql", _PACKAGE / "operators" / "sql")


# Files holding shared WITH-clause steps rather than one job's statement.
_SHARED = ("tract_geography", "region_indicators", "panel_steps")
_USES = "-- uses: "


def _read(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no reference SQL for {name}")


def reference_sql(name: str) -> str:
    """Text of the reference SQL of job ``name``, shared steps included.

    A file whose first line is ``-- uses: <steps> ...`` continues the WITH clause of
    the shared steps files it names, which are put before it in that order.
    """
    text = _read(name)
    first = text.splitlines()[0] if text else ""
    if first.startswith(_USES):
        shared = [_read(step) for step in first[len(_USES):].split()]
        return "\n".join(shared + [text])
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql")
                  if p.stem not in _SHARED)
