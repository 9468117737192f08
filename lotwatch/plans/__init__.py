"""Job and query entry points. Each takes a Spark session and an input directory and returns its main result.

Jobs that write data accept an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
"""
