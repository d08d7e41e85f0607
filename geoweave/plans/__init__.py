"""Whole jobs and named queries over a folder of tables.

Every query function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` (``{folder}/{table}.parquet``) and returns a DataFrame.
SQL constants beside a query state the same result in plain SQL over the
same tables; the test-suite runs them in DuckDB and compares.
"""
