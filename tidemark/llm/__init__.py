"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies
them to a folder of input tables.  The rest of the library does not use this
package.

Functions that run in Python workers are shipped by value, so executors do
not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
