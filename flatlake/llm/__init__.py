"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``). Text work runs in Arrow batches on the executors; what
relates documents to each other runs as Spark joins and aggregates.
"""

import sys

from pyspark import cloudpickle

# Executors need only PySpark, NumPy, PyArrow and, to find personal data, pyahocorasick:
# this code travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
