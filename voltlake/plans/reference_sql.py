"""Reference SQL (DuckDB dialect) stating what some jobs return, read from
the ``sql`` folder beside this module; the test suite compares the Spark
jobs with it over the raw tables registered as views. ``{name}`` in a file
stands for the query of that name."""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return {name: re.sub(r"\{(\w+)\}", lambda part: f"({out[part[1]]})", sql) for name, sql in out.items()}
