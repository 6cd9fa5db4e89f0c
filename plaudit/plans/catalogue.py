"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from plaudit import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the `plaudit.plans` modules that return a DataFrame, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }
