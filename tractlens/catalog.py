"""Catalog of runnable jobs, discovered by inspecting the ``plans`` package."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tractlens import plans

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    module_names = (
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
