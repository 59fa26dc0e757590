"""Discovery of runnable jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskfusion import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions under ``plans`` and ``streaming`` whose first two parameters are ``spark, inputs``."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
    }
