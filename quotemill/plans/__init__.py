"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB
queries, which the tests use as a reference.
"""
