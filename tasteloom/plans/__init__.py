"""Batch jobs: each reads named tables, applies operators, and returns its result.

A job is called as ``job(spark, data)``. ``data`` is a directory of ``<table>.parquet`` files, or a
mapping from table names to paths, such as ``{"train_ratings": ..., "heldout_ratings": ...}``. Jobs
that write tables also take ``output_dir``, which defaults to a new directory on shared storage.

Where a job can be expressed in SQL, a constant below it holds the equivalent DuckDB query, and the
tests validate the job's output against that query.
"""
