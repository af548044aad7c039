"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its task functions are pickled by value, so executors need their
third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
