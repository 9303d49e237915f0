"""Reference SQL of the jobs, for checking them against an independent engine.

Each job with an exactly stated result has a ``<job>.sql`` file beside this
module, written for DuckDB over views named like the input tables.  Shared
pieces live in ``_<piece>.sql`` files and are pulled in with a
``/*include:<piece>*/`` marker, which is replaced by the piece's text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent
INCLUDE = re.compile(r"/\*include:(\w+)\*/")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The expanded reference SQL of job ``name``."""
    text = (HERE / f"{name}.sql").read_text()
    return INCLUDE.sub(lambda m: reference_sql(f"_{m.group(1)}"), text)


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
