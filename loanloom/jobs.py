"""Discovery of jobs that run on a folder of Parquet tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanloom import models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [p.name for p in parameters if p.default is p.empty]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    """Return public functions that require exactly ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for package in (plans, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {name: function for name, function in members if _is_job(function)}
    return dict(sorted(jobs.items()))
