"""Operators that turn raw text into training data for language models.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite existing
columns with the same names and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
