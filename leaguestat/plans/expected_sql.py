"""DuckDB SQL stating what the queries return, used to test the Spark plans.

Each ``sql/<name>.sql`` file computes one query over views named after the
tables.  A file may use another query as a CTE by writing ``{other}``; the
loader substitutes the other file's text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{([a-z][a-z_0-9]*)\}")


@lru_cache(maxsize=None)
def expected_sql(name: str) -> str:
    """The SQL of query ``name`` with the queries it uses inlined."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    return _REF.sub(lambda m: expected_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of the queries that have expected SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
