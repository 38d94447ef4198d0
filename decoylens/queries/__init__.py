"""Predefined queries over a data directory: each query is ``(spark, data_dir) -> DataFrame``.

A data directory holds the input tables of :mod:`decoylens.schemas` as ``<name>.parquet``. Queries
that run a publishing job write to a scratch directory and return the job's output. To persist that
output, run the job directly from :mod:`decoylens.plans` or the command line.
"""
