"""Prepare text corpora for language-model training.

Operators take documents as a DataFrame with ``doc_id`` and ``text`` columns. Spark handles partitioning,
shuffles and joins. Byte- and word-level processing runs on Arrow batches inside Spark tasks.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
