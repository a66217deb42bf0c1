"""Batch jobs, grouped by domain.

A job is a function that takes `(spark, data_dir)` and additional options, where `data_dir` is a lake
or a directory of plain Parquet tables. Each job is paired with a DataFrame transformation that
implements its logic, and often with an equivalent `.sql` reference query used by the tests.
"""
