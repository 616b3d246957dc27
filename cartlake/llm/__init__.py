"""Text corpus preparation for language-model training: deduplication, filtering, search, counting and mixing.

All operators follow the same input conventions:

* Rows with a null id are dropped, because results cannot reference them.
* Rows that share an id are treated as retries and deduplicated, keeping the one whose text sorts last.
* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Columns that an operator does not use are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize functions with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
