"""Registry of all library jobs that run on a plant's data directory, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

from coilcast import plans, streaming


def _discover_jobs(package):
    jobs = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes_data_dir = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if takes_data_dir and not name.startswith("_"):
                jobs[name] = function
    return jobs


BATCH_JOBS = _discover_jobs(plans)
STREAM_JOBS = _discover_jobs(streaming)
