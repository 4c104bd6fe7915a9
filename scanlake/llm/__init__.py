"""Text corpus preprocessing for language model training.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Reporting operators return
only their own columns, with one row per input row. Filtering and rewriting operators preserve the
input columns. In both cases, additional input columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
