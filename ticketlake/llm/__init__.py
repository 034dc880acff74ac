"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its code is pickled by value and shipped with each
job, so executors need the third-party dependencies but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
