"""Spark jobs for yield curves, regulator checks and pension cash flows."""

__version__ = "0.1.0"
