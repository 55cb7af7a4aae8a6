"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenising and sharding.

The operators take documents with an integer `doc_id` and a `text`. They handle edge cases consistently: null text is
treated as empty, a null id is treated as a regular id, empty input produces empty output, and extra columns never
cause conflicts, regardless of name. See `gaintree.llm.plans` for predefined jobs over the standard tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
