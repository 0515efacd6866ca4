"""Text corpus preparation for language model training: filtering, deduplication and packing.

All operators follow the input rules in ``corpus``. Their task functions are pickled by value, so
executors need NumPy, PyArrow, zstandard and tokenizers, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
