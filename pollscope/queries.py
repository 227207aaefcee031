"""Discovers query entry points: public functions whose first parameters are ``spark`` and ``source_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from pollscope import plans, reports, segments, texts


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every table job, report and analysis, keyed by function name."""
    queries = {}
    for package in (plans, reports, segments, texts):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "source_dir"] and not name.startswith(
                    "_"
                ):
                    queries[name] = function
    return queries
