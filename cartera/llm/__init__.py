"""Operators that preprocess a text corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Each operator documents
how it handles nulls, empty strings and duplicate rows. Documents are never truncated, empty input
produces empty output, and extra columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
