"""Registry of the library's queries by name, for the CLI and tools that list them."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "dashboards",
    "loading",
    "cdc",
    "statements",
    "streaming",
    "quality",
    "actuarial",
    "investigation",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each `queries` module. All take `(spark, data_dir)`."""
    modules = [import_module(f"policylens.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
