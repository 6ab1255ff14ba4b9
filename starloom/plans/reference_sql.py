"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file in ``sql/`` is DuckDB SQL over the feed tables,
registered as views under their names. ``plan_dimension_values`` is a helper
view that other statements read.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
HELPER_VIEWS = ("plan_dimension_values",)


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Every query's reference SQL by query name, helper views included inline."""
    helpers = {h: statement(h) for h in HELPER_VIEWS}
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if name in HELPER_VIEWS:
            continue
        sql = path.read_text(encoding="utf-8")
        used = [h for h in HELPER_VIEWS if h in sql]
        if used:
            ctes = ",\n".join(f"{h} AS (\n{_strip(helpers[h])}\n)" for h in used)
            body = _strip(sql)
            if body.upper().startswith("WITH "):
                sql = f"WITH {ctes},\n{body[5:]}"
            else:
                sql = f"WITH {ctes}\n{body}"
        out[name] = sql
    return out


def _strip(sql: str) -> str:
    lines = [line for line in sql.strip().splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip()
