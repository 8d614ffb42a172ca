"""The named jobs: each is a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
