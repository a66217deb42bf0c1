"""The jobs' results, stated a second time in DuckDB SQL so that tests can compare the two.

A job's statement is the `.sql` file of its name beside its module. The statements are written for
clarity on one machine, and build on the views and macros in `terms.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def shared_definitions_sql() -> str:
    """The statements that define the shared views and macros over the core tables."""
    return Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")


def expected_sql(job: Callable) -> str | None:
    """The query that gives the job's result with default options; None if SQL cannot state it."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
