"""Spark jobs that migrate, audit and analyse the nested documents of public consultations."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's few Python task functions by value, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
