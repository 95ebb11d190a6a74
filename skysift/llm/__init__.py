"""Operators that prepare language-model training data: text, embeddings and chats.

Each module holds one operator as functions from DataFrame to DataFrame; ``queries``
applies them to the tables of a data folder.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
