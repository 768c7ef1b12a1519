"""Turn a stream of JSON order messages into keyed tables and search documents with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run in Python workers by value, so this package does not need to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
