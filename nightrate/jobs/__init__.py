"""Built-in jobs that run on a directory of input tables.

Every job is a function `job(spark, data_dir, **options)` that returns a DataFrame. Jobs that
persist data take `work_dir`; pass the same directory again to resume or append. Each job whose
result can be specified exactly has a DuckDB reference query of the same name alongside it, and
the tests compare the job's output against that query.
"""
