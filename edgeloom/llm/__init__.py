"""Operators that turn raw documents into training data for language models.

Operators take documents with a bigint ``doc_id`` and a string ``text``. Other columns are passed
through, unless the operator adds a column with the same name, which replaces the original. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
