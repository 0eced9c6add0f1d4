"""Loader for the reference SQL files."""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


# Leading/trailing Unicode blanks, the same class the Spark side trims.
_BLANK = r"[\t\n\x{0B}\f\r \p{Z}\x{1C}-\x{1F}\x{85}]"


def _expand_trim(sql: str) -> str:
    return re.sub(r"TRIMU\((\w+)\)",
                  lambda m: f"regexp_replace({m.group(1)}, '^{_BLANK}+|{_BLANK}+$', '', 'g')", sql)


def prelude() -> str:
    return _expand_trim((_DIR / "_silver.sql").read_text(encoding="utf-8"))


def sql_for(name: str) -> str:
    body = _expand_trim((_DIR / f"{name}.sql").read_text(encoding="utf-8")).strip().rstrip(";")
    pre = prelude().strip().rstrip(",")
    if body.upper().startswith("WITH "):
        return f"WITH {pre},\n{body[5:]}"
    return f"WITH {pre}\n{body}"


def all_sql() -> dict[str, str]:
    return {p.stem: sql_for(p.stem) for p in sorted(_DIR.glob("*.sql")) if not p.stem.startswith("_")}
