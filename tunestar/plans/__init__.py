"""Jobs and reports.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that store tables write below the session's ``spark.checkpoint.dir``.
"""
