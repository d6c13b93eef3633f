"""Vectorized kernels that executors apply to each Arrow batch.

These modules are pickled by value and shipped with the tasks, so executors do not need the package
installed. They must not import the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
