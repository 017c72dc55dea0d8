"""Independent SQL statements of what several jobs return, kept as `sql/<job>.sql`.

They are written for DuckDB over the raw tables registered as views under
their own names, and serve as executable specifications: the tests run each
one and compare it with the Spark job's result.  A statement may use another
one as a subquery by writing `{{name}}`; it is replaced by that statement's
text without its comment lines.  `{{name:p_}}` reads every table of the
model as `p_<table>` instead, so a report can run over rows a statement has
already filtered.  Files under `sql/parts/` are shared fragments, such as a
list of common table expressions, included as `{{parts/<fragment>}}`.
"""

from __future__ import annotations

import re
from importlib import resources

from estate.model import SPECS


def names() -> list[str]:
    folder = resources.files("estate.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _text(name: str) -> str:
    return resources.files("estate.plans").joinpath("sql", *f"{name}.sql".split("/")).read_text()


def _retarget(sql: str, prefix: str) -> str:
    tables = "|".join(sorted(SPECS, key=len, reverse=True))
    return re.sub(rf"\b({tables})\b", lambda m: prefix + m.group(1), sql)


def statement(name: str) -> str:
    def body(m: re.Match) -> str:
        lines = statement(m.group(1)).splitlines()
        text = "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip().rstrip(";")
        return _retarget(text, m.group(2)) if m.group(2) else text
    return re.sub(r"\{\{([a-z_0-9/]+)(?::([a-z_]+))?\}\}", body, _text(name))
