"""Named jobs over the dealer, staff and power-grid tables.

Every job is a function ``job(spark, base, **params)``: ``base`` is the
folder holding one ``<table>.parquet`` per table.  It returns a lazy
DataFrame (jobs that publish data write it first and return the read of
what they wrote).  Modules that can state a job's result in SQL keep that
SQL beside the job as a constant ending in ``_SQL``; it is written for
DuckDB over views named like the tables and is used by the tests.
"""
