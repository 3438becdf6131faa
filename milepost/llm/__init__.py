"""Training data preparation: language ID, deduplication, decontamination, secret scanning, tokenization, sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Other columns may have any
names; they are ignored, or passed through where documents are returned.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
