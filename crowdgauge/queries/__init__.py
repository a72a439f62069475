"""Predefined queries: functions of `(spark, data_dir)` that read a folder of input tables.

If a query's job writes tables, they go to a new folder under `spark.checkpoint.dir`; call the job
directly to choose the folder. Each `*_sql` module is a DuckDB SQL reference implementation of the
matching query module, written for clarity rather than scale. The tests compare their results.
"""
