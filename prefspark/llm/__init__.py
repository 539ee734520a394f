"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and encoding.

Documents have an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise, null text
is treated as empty, ids may be null or duplicated, each input row produces one output row, extra
columns are ignored regardless of name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize the array helpers by value in task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
