"""``DataFrame -> DataFrame`` building blocks.

Operators take and return DataFrames, so they chain with ``df.transform`` and
let Catalyst plan the whole job at once.  Series keys and column names are
arguments where a step is generic (grids, interpolation, clustering).
"""
