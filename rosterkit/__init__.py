"""rosterkit: clean, enrich, merge and rank football-player tables on Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job. The
modules are:

- ``functions``: column expressions (text cleansing, money parsing, codes).
- ``sources``: Parquet and CSV readers and writers, including partitioned
  CSV exports and header-checked CSV ingest.
- ``operators``: table operators (cleansing, lookup joins, merges, update
  feeds, reports).
- ``plans``: the named queries and jobs, each a function of
  ``(spark, tables_folder)``.
- ``streaming``: Structured Streaming versions of ingest, merge and reports.
"""

__version__ = "0.1.0"
