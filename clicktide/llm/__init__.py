"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

The package is pickled by value, so executors need numpy, pandas and pyarrow but do not need clicktide installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
