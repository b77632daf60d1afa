"""Reference queries in DuckDB SQL that compute each job's result from the source tables.

The queries favour clarity over scalability and serve as an independent check of the Spark jobs. Each is stored
in its package's ``sql`` folder and named after the job. A line ``-- include: <package>/<name>`` is replaced with
the contents of the referenced SQL file.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^ *-- include: (\S+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the query ``<package>/<name>``, recursively expanding its includes."""
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql(match[1]), _sql_file(name).read_text("utf-8")
    )


def plain_sql(job: Callable) -> str | None:
    """Return the reference query for ``job`` with default parameters, or None if it has no SQL equivalent."""
    name = f"{job.__module__.split('.')[1]}/{job.__name__}"
    return load_sql(name) if _sql_file(name).is_file() else None


def _sql_file(name: str):
    package, query_name = name.split("/")
    return files("orderloom") / package / "sql" / f"{query_name}.sql"
