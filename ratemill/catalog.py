"""Catalog of exchange-rate jobs that run on an exported dataset, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "analytics",
    "feed",
    "forecasting",
    "maintenance",
    "marts",
    "plans",
    "quality",
    "streaming",
    "trading",
)


def discover_dataset_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all functions in ``JOB_PACKAGES`` whose first two parameters are ``spark, data_dir``."""
    packages = [import_module(f"ratemill.{name}") for name in JOB_PACKAGES]
    modules = [
        import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    jobs = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    return dict(sorted(jobs.items()))
