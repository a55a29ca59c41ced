"""Reference SQL for the queries, in the DuckDB dialect.

The statements are stored in each package's ``sql`` directory. They define a query's expected
output without regard to scale, and the tests compare the Spark results against them.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the SQL for ``package/query``, inlining each ``{{package/other}}`` as a subquery."""
    package, query_name = name.split("/")
    template = (files("lakewarden") / package / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template
    )
