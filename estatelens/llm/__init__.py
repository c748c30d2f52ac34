"""Operators that prepare text collections for language-model training.

Nothing else in the library depends on this subpackage. Its task-side code is
shipped by value, so executors need Python's packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
