"""Operators that turn a table of documents into training data for language models.

See this package's ``README.md`` for the operator list and ``documents`` for edge-case handling.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
