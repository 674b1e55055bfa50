"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage.  Its functions are sent to executors by
value, so a cluster needs Python with pyarrow, numpy, pandas, zstandard and tokenizers on its
workers, but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
