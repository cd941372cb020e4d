"""DuckDB statements of what each query returns, used to check the Spark jobs.

``sql/warehouse_layers.sql`` rebuilds staging and the warehouse from the landed
tables as common table expressions; each ``sql/<query>.sql`` file is the final
SELECT of one query over them. ``RATIO9(n, d)`` in those files expands to an
exact integer computation of n / d rounded half away from zero to 9 places
(NULL when d is 0 or NULL), as DuckDB's own decimal division returns a double.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "warehouse_layers"

_RATIO = re.compile(r"RATIO9\(([^,()]+),\s*([^()]+)\)")


def _ratio9(match: re.Match) -> str:
    n, d = match.group(1).strip(), match.group(2).strip()
    nc = f"CAST(({n}) * 100 AS HUGEINT)"
    dc = f"CAST(({d}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"CAST(sign({nc}) * sign({dc}) * ((2 * abs({nc}) * 1000000000 + abs({dc})) "
            f"// (2 * abs({dc}))) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(38,9)) END)")


def expand(sql: str) -> str:
    """Expand ``RATIO9`` calls into plain DuckDB SQL."""
    return _RATIO.sub(_ratio9, sql)


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != BASE)


def oracle_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return expand(f"WITH\n{base},\nq AS (\n{body}\n)\nSELECT * FROM q")


def oracle_queries() -> dict[str, str]:
    return {name: oracle_sql(name) for name in oracle_names()}
