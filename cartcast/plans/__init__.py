"""Spark jobs. Each takes ``(spark, data_dir, ...)`` and returns its result as a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory in shared storage. A ``.sql``
file next to a job holds the DuckDB reference query that the tests compare its result against.
"""
