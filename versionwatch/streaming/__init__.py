"""Structured Streaming jobs of the audit.

Sessions arrive as Parquet files; each job reads them with a declared schema, keeps its
progress in a checkpoint below the session's shared folder, and writes each micro-batch
to a folder named by its batch id. A replayed batch overwrites its own folder, so the
output is exactly-once even though ``foreachBatch`` delivers at least once.
"""
