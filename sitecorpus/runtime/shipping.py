"""Serialize Python helpers with the tasks that call them, so executors do not need this package installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Serialize a module's functions and classes by value instead of by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
