"""Prepare a text corpus for training: score, filter, deduplicate, mix, tokenize and shard it.

Operators select only the columns they need, so other input columns cannot cause name collisions.
Where an operator takes ``keep``, those columns are passed through to the output, unless it computes
a column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
