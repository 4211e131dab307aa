"""Prepare text corpora for language model training: filter, deduplicate, mix and shard.

The operators take a DataFrame and return its rows with result columns added. They all handle edge
cases the same way:

* Null text is treated as empty, and texts are never truncated.
* Every row is a separate document, even if its ID is null or duplicated. IDs are integers.
* Other columns pass through, unless a result column of the same name overwrites them.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
