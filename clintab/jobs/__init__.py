"""Named jobs: each is ``(spark, data_dir) -> DataFrame`` over the tables in a folder.

``data_dir`` holds one Parquet table per name (``adae.parquet`` or ``adae/``).
Jobs that have a plain SQL statement of their result carry it as a module
constant named ``<JOB>_SQL``, written for DuckDB over views named like the
tables; the test suite compares each job with its statement.
"""
