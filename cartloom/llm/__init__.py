"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` and adds result columns. Existing columns pass through unless a
result column has the same name and replaces them. Empty input produces an empty result. Invalid UTF-8 bytes are
decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
