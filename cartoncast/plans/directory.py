"""Discovery of built-in queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cartoncast import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in each ``queries`` module that require only ``spark`` and ``data_dir``."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in vars(
            import_module(f"{plans.__name__}.{subpackage}.queries")
        ).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _get_required_params(function) == ["spark", "data_dir"]
    }


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
