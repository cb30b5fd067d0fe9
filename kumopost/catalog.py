"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from kumopost.plans import (
    backtest,
    charts,
    feed,
    indicators,
    learning,
    ledger,
    pages,
    quiz,
    screen,
)
from kumopost.streaming import delivery, market, web

JOB_MODULES = (
    screen,
    feed,
    indicators,
    backtest,
    charts,
    pages,
    quiz,
    ledger,
    learning,
    market,
    web,
    delivery,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions, keyed by name. Each takes `(spark, data_dir)` and keyword options."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
