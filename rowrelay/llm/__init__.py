"""Operators that prepare text for training language models: cleaning, deduplicating, mixing, encoding and sharding.

Documents are rows with an integer ``doc_id`` and a ``text``; see `rowrelay.llm.documents`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
