"""The array arithmetic that tasks apply to one Arrow batch at a time."""

import sys

from pyspark import cloudpickle

# Tasks carry these functions with them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
