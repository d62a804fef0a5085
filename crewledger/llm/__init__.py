"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
