"""Operators that turn a corpus into training data for language models.

They take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns,
of any name, are ignored by operators that report on documents and kept by those that return them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
