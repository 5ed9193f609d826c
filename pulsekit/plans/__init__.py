"""Jobs ``(spark, data_dir) -> DataFrame`` with the report defaults.

Each module also holds DuckDB reference SQL for its jobs (``*_SQL``), written
directly over the input tables, which the tests compare the jobs with.
``backfill`` holds the writers of the date-partitioned tables.
"""
