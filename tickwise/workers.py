"""Shipping Python code to executors.

Functions that run inside tasks (``mapInPandas`` scans, streaming state
processors) are pickled by value together with the package, so executors
need only pandas, numpy and pyarrow, not an installed copy of this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle ``module_name`` and the rest of its top-level package by value."""
    root = module_name.split(".", 1)[0]
    __import__(root)
    cloudpickle.register_pickle_by_value(sys.modules[root])


def kept(name: str, key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept under ``name`` for as long as this Python process lives and ``key`` stays the same.

    Tasks get new copies of the functions shipped to them, and so of any cache those hold.
    The store is therefore a module of its own, which needs no file on the executor.
    """
    store = sys.modules.setdefault("_kept_between_tasks", ModuleType("_kept_between_tasks")).__dict__
    if name not in store or store[name][0] != key:
        store[name] = (key, make())
    return store[name][1]
