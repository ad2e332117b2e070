"""Structured Streaming jobs that incrementally update output tables.

Each job is a ``Maintainer``, which can be started on any streaming DataFrame. A companion function
taking ``(spark, data_dir)`` processes all available input and returns the resulting table. Calling
it again with the same ``output_dir`` resumes from the last checkpoint.
"""
