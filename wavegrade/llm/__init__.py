"""Operators that turn a raw text corpus into training data: filtering, deduplication, tokenization and search.

Their task code is pickled by value, so executors need NumPy, PyArrow, ``regex``, ``tiktoken`` and ``tokenizers``
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
