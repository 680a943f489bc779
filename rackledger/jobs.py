"""Job registry and shared job utilities.

A job is a function ``(spark, landing_dir, ...) -> DataFrame``. Jobs that persist data also accept a
``warehouse_dir``; if it is omitted, a temporary warehouse is created in the shared scratch directory. All other
parameters are keyword options with defaults, which the CLI exposes as flags.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
JobFunction = TypeVar("JobFunction", bound=Job)

# Jobs never read the system clock, so reruns are deterministic. The CLI requires every timestamp explicitly.
DEFAULT_AS_OF = datetime(2025, 7, 1, 2, tzinfo=UTC)

_JOB_PACKAGES = ("rackledger.plans", "rackledger.streaming")
_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql"
_job_registry: dict[str, Job] = {}


class Example(tuple):
    """Marks a default list as example values only. In the CLI, the option defaults to empty instead."""


def job(function: JobFunction) -> JobFunction:
    """Register a function as a job under its function name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def writes_to_warehouse(function: Job) -> bool:
    """Return whether a job writes to a warehouse rather than only returning rows."""
    return "warehouse_dir" in inspect.signature(function).parameters


def load_job_sql(function: Job) -> str | None:
    """Load the DuckDB query equivalent to running the job with default options, or None if it has none.

    The query reads views of the landing tables and is stored next to the job in ``sql/<job>.sql``. Tests check the
    job's output against it. An optional first line ``-- uses: a, b`` lists shared CTEs from ``plans/sql`` to prepend.
    """
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    if not path.exists():
        return None
    query = path.read_text(encoding="utf-8")
    ctes = _resolve_shared_expressions(query)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


def _resolve_shared_expressions(query: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs used by ``query`` and return them in dependency order."""
    ctes = {}
    header = re.match(r"-- uses: (.*)", query)
    for name in header[1].split(", ") if header else []:
        cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= {**_resolve_shared_expressions(cte_sql), name: cte_sql}
    return ctes
