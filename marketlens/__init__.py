"""marketlens: marketplace and delivery analytics as composable Spark DataFrame jobs.

Operators take DataFrames and return lazy DataFrames; jobs under ``plans`` and
``streaming`` read and write tables at paths their callers give them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
