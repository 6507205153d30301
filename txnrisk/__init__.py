"""Fraud detection on card payments with Apache Spark: profile, train, evaluate, explain, score."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize array kernels with the tasks that call them, so executors need only NumPy and PyArrow
# and always run the same version of this package as the submitted job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
