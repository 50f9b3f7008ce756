"""Operators that prepare text for training language models.

Nothing else in the library depends on this subpackage. Its task code is pickled by value, so
executors need NumPy, PyArrow and the other dependencies installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
