"""Named jobs.  Each is a function ``(spark, folder)`` that reads the raw tables
stored in ``folder`` and returns its result as a DataFrame.  Reference SQL kept
beside a job states its result in DuckDB's dialect over the same tables.
"""
