"""Structured Streaming jobs for the result topic, the summary topic and the landing directory.

Each ``start_*`` function starts a job and returns its ``StreamingQuery``. Use ``awaitTermination``
to wait for it. A job restarted with the same checkpoint resumes where it stopped.
"""
