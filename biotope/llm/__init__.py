"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (or web pages); the
functions take and return DataFrames. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the executors
# don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
