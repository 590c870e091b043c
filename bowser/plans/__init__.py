"""The jobs.

Each public job is a function ``job(spark, tables_dir) -> DataFrame`` that reads
the stored tables under ``tables_dir`` and returns its result as a lazy
DataFrame (jobs that write tables return what they read back).  Module
constants ending in ``_SQL`` restate a job's result in DuckDB SQL over the same
tables; the tests compare the two.
"""
