"""Named jobs over a lake folder: each takes (spark, lake root) and returns a DataFrame.

A lake folder holds one Parquet file per table (``<root>/<name>.parquet``).
Where a job's result can be stated in SQL, the module keeps that SQL as a
constant next to the job; the tests run it in DuckDB over the same tables.
"""
