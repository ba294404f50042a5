"""versionwatch: a Spark-native audit of the client libraries that connect to a warehouse.

The audit reduces a session log and a login log to an inventory of who uses which client
version from which tool, operating system and IP address, grades every inventory row
against a client version-support catalog, keeps the inventory current with incremental
batch and Structured Streaming jobs, and reports deprecation trends and recent usage.

Every operator is a DataFrame-to-DataFrame function built from Spark's native column
expressions, so Catalyst pushes filters and column selections into the Parquet scans and
whole-stage code generation runs the work inside the JVM.
"""

__version__ = "0.1.0"
