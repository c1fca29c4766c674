"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. See ``corpus`` for how the operators handle edge-case rows.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
