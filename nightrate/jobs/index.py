"""Discover the built-in jobs and load their reference SQL queries."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from nightrate import jobs, streaming

type Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the batch and streaming `queries` modules, keyed by name."""
    modules = [
        import_module(info.name)
        for package in (jobs, streaming)
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if info.name.endswith(".queries")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def load_job_sql(job: Job) -> str | None:
    """Load the job's DuckDB reference query (over views named after its tables), or `None`."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
