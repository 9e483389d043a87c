"""Credit-risk analytics on Spark for applicants with little or no banking history."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy and Arrow helpers that run inside tasks are serialized with the
# task, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
