"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* every row is a document, including duplicate rows and rows with a null ID;
* null text is treated as empty, and text is never truncated;
* the output has one row per document, with the input columns followed by the operator's columns,
  which replace input columns of the same name;
* empty input produces an empty result with the same output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
