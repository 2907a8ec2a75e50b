"""End-to-end jobs and reports. Each is called as ``job(spark, data_root)`` and returns a DataFrame.

Jobs that write output also accept an ``output_root``. It defaults to a new folder under
``spark.checkpoint.dir``, so they can run against a read-only data root.
"""
