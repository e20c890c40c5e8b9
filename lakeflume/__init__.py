"""Batch and streaming Spark jobs that aggregate athlete records and results into summaries.

The packages build on each other in this order:

- ``functions``: column expressions for text, numbers, measurements, JSON and CSV.
- ``operators``: DataFrame operators that handle data skew.
- ``sources``: Parquet tables, CSV files, databases, topics and the console.
- ``plans``: the batch jobs and reports.
- ``streaming``: the Structured Streaming jobs.
- ``queries``: every job as a function that takes a session and a dataset directory.
- ``cli``: every job as a command that runs against user-specified lakes, tables and topics.
"""
