"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and one job that
applies it to the documents, pages or embeddings table of a folder.  Nothing
else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Executors receive the Python code of these operators with the tasks, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
