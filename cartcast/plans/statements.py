"""Reference SQL for each job's output, written in the DuckDB dialect against views named after the input tables."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_job_sql(job: Callable) -> str | None:
    """Load the query in ``<job name>.sql`` next to the job's module, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    return f"{Path(__file__).with_name('parsed_inputs.sql').read_text()}SELECT * FROM (\n{path.read_text()})"
