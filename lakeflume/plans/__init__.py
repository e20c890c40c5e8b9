"""Batch jobs and reports on athletes and their results.

Jobs take tables and directories and write their output. Reports take DataFrames and return one.
Docstrings note if a report needs *silver* rows (cleaned and deduplicated) or only *cleaned* ones.
"""
