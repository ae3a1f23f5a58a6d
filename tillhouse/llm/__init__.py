"""Training corpus preparation: filtering, deduplication, search, tokenization and sharding.

Text operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and a vector column.
Ids may be duplicated or null, and other columns may have any name. Reused intermediate results are
checkpointed under ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
