"""Predefined jobs and reports: functions that take ``(spark, data_dir)`` and read a folder of source tables.

They call the library with the parameters of one month-end close; see :mod:`ledgerwright.queries.close`.
Jobs that write tables use a new folder under ``spark.checkpoint.dir``. Each module has a companion
``_sql`` module with equivalent DuckDB SQL queries, and the tests compare their results.
"""
