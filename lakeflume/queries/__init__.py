"""Job and report entry points, each taking a session and ``sf_dir``, a ``Dataset`` directory.

A query only connects its job to the dataset. Lakes, checkpoints and sinks are written to a new
working directory, and the returned DataFrame reads them back.

Where a query's result can be expressed in SQL, a constant next to the query holds the DuckDB
equivalent. Tests validate the distributed job against this reference SQL; the jobs never run it.
"""
