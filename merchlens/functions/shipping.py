"""Shipping library code to Python workers together with the functions that use it."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_udfs(module_name: str) -> None:
    """Pickle ``module_name``'s functions and classes by value inside Python UDFs.

    Executors then run the code they are sent, without needing this package installed on
    every worker node.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
