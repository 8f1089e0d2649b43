"""Reference SQL queries, in DuckDB's dialect, that define the expected output of the jobs.

A job's query is stored next to its module as ``<job name>.sql``. It is written for clarity rather
than scale, and the tests compare the Spark job's output against it. A ``{{name}}`` placeholder
expands to the subquery in ``operators/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SUBQUERY_DIR = Path(__file__).parent / "operators"


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _expand_sql_template(path: Path) -> str:
    def expand_subquery(match: re.Match) -> str:
        return f"(\n{_expand_sql_template(_SUBQUERY_DIR / f'{match[1]}.sql')})"

    return re.sub(r"\{\{(\w+)\}\}", expand_subquery, path.read_text(encoding="utf-8"))


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Estimates and trained models have none."""
    return _get_sql_path(job).exists()


def load_job_sql(job: Callable) -> str:
    """Load the job's reference query, ready to run over views named after the input tables."""
    return _expand_sql_template(_get_sql_path(job))
