"""Operators that turn a table of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text``. Per-document operators add columns to their
input, overwriting any with the same name, and preserve every row, including duplicates and null
ids. Cross-document operators return their own schema and ignore all other input columns. All
operators treat null text as empty, process texts without truncation, and return an empty result
for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
