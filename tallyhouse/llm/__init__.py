"""Operators that prepare text for training language models: filter, deduplicate, encode and pack.

Each takes a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise,
an operator preserves all input rows and columns and adds its own columns, overwriting any with the
same name. Null text is treated as empty, and empty input produces empty output. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
