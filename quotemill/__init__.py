"""Quotemill: mining price series on Spark.

``functions``  column expressions: indicators, association rule metrics, numeric guards.
``operators``  DataFrame transformations: cleaning, features, models, regimes, rules.
``sources``    input tables, landing files and job output tables.
``plans``      batch jobs, each a function of ``(spark, data_dir)``.
``streaming``  jobs that update tables incrementally as rows arrive.
``kernels``    the few NumPy routines that run inside Spark tasks.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that Quotemill does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
