"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and sharding.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others unless documented otherwise. Null
text is treated as an empty string. Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
