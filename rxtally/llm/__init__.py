"""Operators that prepare a text corpus for training language models.

They take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. An operator that adds columns
overwrites existing columns of the same name and passes all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and pyarrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
