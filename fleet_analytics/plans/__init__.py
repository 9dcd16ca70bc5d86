"""Named queries and jobs over a hire database folder.

Every function here takes ``(spark, folder)``, where ``folder`` holds one
Parquet dataset per raw table, and returns a lazy DataFrame.  Where a query's
result can be stated in plain SQL, a reference statement for DuckDB sits
beside it as a module constant (``*_SQL``), written over the raw tables; the
tests run both and compare.
"""
