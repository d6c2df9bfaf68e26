"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns, and follow these rules:

* Results have one row per `doc_id`. Duplicate ids are resolved by keeping the maximum `text`, and
  rows with a null id are dropped, since they could not be identified in the output.
* Null text is treated as empty, and text is never truncated.
* Other columns are ignored regardless of their names, and empty input produces an empty result.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
