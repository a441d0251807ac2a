"""Predefined jobs that run on a directory of shop tables.

Each job takes ``(spark, data_dir)``, composes sources, operators and sinks, and returns a
DataFrame. Jobs that write output use a new directory under ``spark.checkpoint.dir`` unless given
a store or directory; ``data_dir`` is read-only. Reruns against the same store are incremental and
add only new input. Streaming jobs track their progress in the store's checkpoint directory.

Jobs that can be expressed in SQL have a matching ``*_SQL`` reference query in DuckDB's dialect.
The query documents the expected result, and the tests validate the job against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                jobs[name] = function
    return jobs
