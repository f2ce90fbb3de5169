"""Wakeline: execution histories of durable workflows as Spark tables and streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
