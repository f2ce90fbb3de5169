"""Built-in reports and jobs. Each takes a SparkSession and a history directory, and returns a DataFrame.

Queries that write tables also take a ``target`` directory. All other parameters have defaults; the
default dates are defined in :mod:`wakeline.queries.period`. Run any query with ``python -m wakeline``.
"""
