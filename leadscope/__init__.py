"""Lead, broadcast, delivery, folder and sales analytics on Spark.

Every public operator takes DataFrames (or Columns) plus plain parameters and
returns a lazy DataFrame (or Column) built from Spark SQL functions, joins,
aggregations and windows.  Jobs that read tables take the folder holding them
as an argument.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
