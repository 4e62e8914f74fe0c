"""What the operators' Python tasks share."""

from __future__ import annotations

import sys
import types

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to executors by value, so that they need no
    installed copy of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker process.

    Each task unpickles its functions afresh, so a plain module global would be
    empty again for every task; workers are reused, and so is this.
    """
    store = sys.modules.setdefault("plotwise_worker_cache", types.ModuleType("plotwise_worker_cache"))
    return store.__dict__.setdefault(name, {})


def sample_by_hash(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About `rows` rows of `df` (all of them if it has fewer), chosen by a hash
    of `keys`, so that reruns choose the same ones."""
    total = df.count()
    if total <= rows:
        return df
    share = F.lit(int(rows / total * 2**40))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(2**40)) < share)


ship_with_tasks(__name__)
