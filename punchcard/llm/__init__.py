"""Operators for preparing text as training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside each job, so the
# cluster's Python needs the third-party libraries but no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
