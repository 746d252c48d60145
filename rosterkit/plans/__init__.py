"""Named queries and jobs.

Each query is a function ``(spark, folder) -> DataFrame`` that reads the
player tables from ``folder`` (``player_rows``, ``country_continents`` and
``salary_updates``, one Parquet file each). Where a query's result can be
stated in SQL, the module also holds that SQL, in DuckDB's dialect over views
named like the tables, as ``<NAME>_SQL``; the tests compare the two.
"""
