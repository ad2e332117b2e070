"""Job discovery for the CLI and schedulers."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from quotemill import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in each ``plans`` and ``streaming`` module's ``__all__``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            exports = {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
            jobs |= {
                name: job for name, job in exports.items() if inspect.isfunction(job)
            }
    return jobs
