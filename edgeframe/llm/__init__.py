"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` and a ``text`` column. The rest of the library does not depend on
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
