"""Serialize the modules that Python workers need along with their tasks."""

import sys

from pyspark import cloudpickle


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so executors don't need this package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
