"""End-to-end audit jobs and the named audit queries built on them.

Each named query takes ``(spark, data_dir)``: the folder holding the audit's input
tables as ``<table>.parquet``. Jobs that store state write below the session's shared
checkpoint folder, in a folder of their own per run.
"""
