"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

All operators follow these conventions; their own docstrings cover operator-specific behavior:

- Operators that annotate rows return one row per input row, including duplicates, and preserve all input columns. An
  output column overwrites an input column of the same name; no other column names are reserved.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
