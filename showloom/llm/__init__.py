"""Corpus preparation for language model training: filtering, deduplication, scoring, token files and packing.

All operators follow these conventions; see their docstrings for operator-specific behaviour:

- Documents are rows with a `text` column and, where order or identity matters, an integer `doc_id`.
- Null text is treated as an empty string. Text is never truncated.
- Each row is a separate document, even if it duplicates another row or its id. Null ids sort last.
- Other columns pass through. An output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
