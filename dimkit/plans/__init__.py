"""Named plans: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` is a folder of tables laid out as described in ``dimkit.sources.dataset.Dataset``, and is never modified.
Checks (``quality``), ``reports`` and ``models`` query it. ``loads`` and ``streams`` are sandboxed job runs: they
run the real entry point against tables in shared scratch space and return its output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every plan in this package, keyed by function name."""
    return {
        name: function
        for module in walk_packages(__path__, f"{__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }
