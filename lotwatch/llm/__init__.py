"""Operators that prepare a text corpus for training language models.

All operators share the following input contract and document any additional rules of their own:

- An operator reads only the columns it specifies, so extra columns cannot cause name collisions.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- ``doc_id`` identifies a document. Rows with the same ``doc_id`` are treated as duplicates and get the same result.
- A row with a null ``doc_id`` gets its own result, but is never compared with other documents.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
