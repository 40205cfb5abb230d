"""Registry of the jobs and reports of all subject areas, keyed by name."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from parcelyard import plans


def areas() -> list[ModuleType]:
    """Import and return the packages that export jobs and reports."""
    batch_packages = [
        mod.name
        for mod in pkgutil.iter_modules(plans.__path__, "parcelyard.plans.")
        if mod.ispkg
    ]
    return [import_module(name) for name in [*batch_packages, "parcelyard.streaming"]]


def jobs() -> dict[str, Callable]:
    """Return the job functions, which take run parameters and paths and write their results."""
    return {
        name: function
        for name, function in _get_exported_functions().items()
        if name.startswith("run_")
    }


def reports() -> dict[str, Callable]:
    """Return the report functions, which take ``(spark, warehouse)`` and return a DataFrame."""
    return {
        name: function
        for name, function in _get_exported_functions().items()
        if not name.startswith("run_")
    }


def _get_exported_functions() -> dict[str, Callable]:
    return {
        name: getattr(package, name) for package in areas() for name in package.__all__
    }
