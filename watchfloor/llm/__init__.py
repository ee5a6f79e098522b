"""Text corpus preprocessing for language model training.

Most operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Operators that
add columns to their input overwrite any existing columns with the same names.
"""

from pyspark import cloudpickle

import watchfloor

# Pickle task functions by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(watchfloor)
