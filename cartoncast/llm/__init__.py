"""Text corpus preprocessing for LLM training: filtering, deduplication, tokenization, packing and search."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
