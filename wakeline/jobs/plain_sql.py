"""Single-node reference SQL (DuckDB dialect) that defines each job's expected output.

Each query is in a ``.sql`` file named after the job, next to the job's module. The queries favour clarity over
scalability, and the tests compare job output against them.
"""

import inspect
import re
from pathlib import Path

from wakeline.jobs import Job

# Shared views available to queries, in dependency order: each may reference those listed before it.
_VIEWS = (
    "landed_images",
    "unique_changes",
    "effective_changes",
    "group_positions",
    "log_ends",
    "group_scrapes",
    "topic_scrapes",
    "commit_speeds",
    "produce_speeds",
    "snapshot_documents",
    "snapshot_entries",
    "checked_jobs",
    "scheduled_records",
)


def get_job_sql(job: Job) -> str | None:
    """Return the job's self-contained query over the data directory's tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_views(path.read_text(encoding="utf-8")) if path.exists() else None


def with_views(query: str) -> str:
    """Prepend the shared views that the query depends on as CTEs."""
    ctes: list[str] = []
    for view in reversed(_VIEWS):
        if any(re.search(rf"\b{view}\b", sql) for sql in (query, *ctes)):
            definition = (Path(__file__).with_name("views") / f"{view}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{view} AS (\n{definition})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
