"""Reference SQL of the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is a single DuckDB ``SELECT`` over the input
tables registered as views under their own names.  Shared common table
expressions live in ``sql/fragments/<name>.sql`` and are spliced in where a
query names them as ``{{name}}``.  Tests run each SQL next to its Spark job
and compare the rows.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"\{\{([a-z_]+)\}\}")


def _folder():
    return resources.files("pharmgraph.plans").joinpath("sql")


def reference_sql() -> dict[str, str]:
    """Query name → SQL text (fragments expanded) for every reference SQL file."""
    folder = _folder()
    fragments = {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8").strip()
        for f in folder.joinpath("fragments").iterdir()
        if f.name.endswith(".sql")
    }
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            text = item.read_text(encoding="utf-8")
            out[item.name[: -len(".sql")]] = _FRAGMENT.sub(lambda m: fragments[m.group(1)], text)
    return out
