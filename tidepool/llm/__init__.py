"""Jobs that prepare a text corpus for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to
stored tables.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so a cluster
# needs no copy of the package on its workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
