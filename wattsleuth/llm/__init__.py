"""Operators that turn a raw text corpus into language-model training data.

All operators take DataFrames with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string, and null ids sort last.
- Empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name; all other columns pass through.
- A task holds a few megabytes of text in memory at a time, or one document if that is larger.
- Data that is read more than once is first written to the shared checkpoint directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
