"""Operators that prepare text corpora for training language models.

They take documents with an integer ``doc_id`` and a string ``text``. All other columns pass
through unchanged, except that a column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
