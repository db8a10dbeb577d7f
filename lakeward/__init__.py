"""lakeward: data-lake ingestion and data-quality jobs on Spark.

Source files become stream records, records land in a date-partitioned raw
zone, raw payloads are parsed into a bronze table, and any table can be
profiled, given suggested constraints, verified and measured, with the
results kept as run-partitioned history tables.  Everything is expressed
with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
