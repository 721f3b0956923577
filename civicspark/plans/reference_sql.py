"""Reference SQL (DuckDB dialect) stating what some queries return, over the raw tables as views.

The statements live as ``.sql`` files in ``plans/sql``. A statement may embed another one with a
``/*name*/`` marker, which is replaced by that statement's text.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files("civicspark.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"/\*([a-z_]+)\*/", lambda m: reference_sql(m.group(1)), text)
