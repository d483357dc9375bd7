"""Batch jobs.

Each job has a DataFrame transformation and an entry point ``job(spark, source, ...)`` that reads the export at
``source``. Jobs that write take an ``output`` directory and return the written rows. If ``output`` is omitted, they
write to a scratch directory that lasts for the lifetime of the application. Jobs with a ``replace`` option fail if
the output already exists, unless that option is set.

Each job has a matching ``.sql`` file with a DuckDB reference implementation. The tests compare the two results.
"""
