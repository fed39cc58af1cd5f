"""Operators that turn crawled pages and raw documents into training data.

Documents are rows with ``doc_id`` and ``text``. Unless documented otherwise, an operator returns
each input row exactly once with its result columns added, and follows these rules:

- Null text is treated as empty, and text is never truncated.
- Ids may be missing or non-unique. Duplicate rows are preserved and get the same result.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
