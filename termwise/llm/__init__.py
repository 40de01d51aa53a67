"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented.
Output columns overwrite input columns of the same name; any other extra columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
