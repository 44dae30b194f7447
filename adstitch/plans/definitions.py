"""Reference SQL definitions for validating job results with DuckDB.

Each definition is a `<job>.sql` file next to the job's module. It can query the input tables by
name and the views in `views.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL as a single DuckDB query, or None if it has no definition."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    views_sql = Path(__file__).with_name("views.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
