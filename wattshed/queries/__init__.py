"""Every dataset, report and job, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables defined in :mod:`wattshed.sources.tables`. A query that runs a job or a stream
writes to a new directory under ``spark.checkpoint.dir`` and returns that output. To maintain persistent tables,
call :mod:`wattshed.jobs` or :mod:`wattshed.streaming` with your own output location.
"""
