"""Dimensional modelling of large event and snapshot tables with PySpark."""

__version__ = "0.1.0"
