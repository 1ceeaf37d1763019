"""Operators that turn a table of raw documents into training data for language models.

They take DataFrames with a ``text`` column, plus a ``doc_id`` for cross-document references.
``queries`` applies each operator to a directory of tables. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
