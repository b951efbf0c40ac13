"""Built-in jobs and reports over an export: each takes ``(spark, data_dir)`` and returns a DataFrame.

The export is never modified. Jobs that write use a new warehouse under ``spark.checkpoint.dir`` that lasts for
the lifetime of the application, so they act as dry runs against the exported state. To persist a warehouse, call
the same jobs from :mod:`tallyhouse.plans` and :mod:`tallyhouse.streaming` with your own directory.
"""
