"""Prepare text corpora for training language models: filter, deduplicate, scrub and tokenize.

Operators take and return DataFrames. Unless documented otherwise, null text is treated as empty,
text is never truncated, other columns pass through, and an output column replaces any input
column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
