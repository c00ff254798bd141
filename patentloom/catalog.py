"""Registry of named queries: public functions whose first parameters are `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("patentloom.plans", "patentloom.jobs", "patentloom.learning")


def queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        query.__name__: query
        for package in _PACKAGES
        for query in _discover_queries(package)
    }


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _discover_queries(package: str) -> Iterator[Query]:
    for module in pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    ):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.name
            )
            if is_module_function and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    yield member
