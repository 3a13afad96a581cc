"""Discovery of the jobs and reports that run on a data folder. Each takes (spark, data_dir)."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("plans", "quality", "reports", "devices", "streaming", "models")


def _has_job_signature(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters.values())
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages that require only ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"viewtally.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and not name.startswith("_")
                    and _has_job_signature(function)
                ):
                    jobs[name] = function
    return jobs
