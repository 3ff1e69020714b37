"""Text corpus preprocessing for language model training.

Operators read a table of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

* Null text is treated as empty, and text is never truncated.
* An empty input produces an empty result.
* Operators read only the columns they name, so other columns cannot cause name collisions.
* Row-wise operators return one row per input row. Operators that compare documents first apply
  ``documents.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
