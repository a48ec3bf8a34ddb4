"""DuckDB statements stating what some jobs return, used by the tests.

Each ``biotope/plans/sql/<job>.sql`` holds the final SELECT of one job;
``_occurrences.sql`` holds the shared steps (first-arrived records, blanks,
closed point-in-cell lookup, the standard niche model) written in plain SQL
with range tests instead of the library's fixed-point arithmetic, so the two
implementations check each other. Tables are read as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "plans" / "sql"
PRELUDE = "_occurrences.sql"


def _load() -> dict[str, str]:
    prelude = (SQL_DIR / PRELUDE).read_text()
    out = {}
    for f in sorted(SQL_DIR.glob("*.sql")):
        if f.name == PRELUDE:
            continue
        out[f.stem] = f"WITH {prelude}\n{f.read_text()}"
    return out


ORACLES: dict[str, str] = _load()
