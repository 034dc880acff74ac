"""Dynamic programming solvers that run on executors, each on one daily time series aggregated from the tickets.

The package is pickled by value, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
