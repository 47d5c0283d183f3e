"""Query plans over a data folder: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``.  The
functions compose the operators of :mod:`loam.operators`; nothing runs until
the caller triggers an action.
"""
