"""Discover the library's jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from countyworks import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find every public batch or streaming function that takes ``spark`` and ``location`` and returns a DataFrame."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return find_jobs_in_modules(*modules)


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(name, function)
    }


def _is_job(name: str, function: Job) -> bool:
    signature = inspect.signature(function)
    has_job_parameters = list(signature.parameters)[:2] == ["spark", "location"]
    return (
        has_job_parameters
        and signature.return_annotation == "DataFrame"
        and not name.startswith("_")
    )
