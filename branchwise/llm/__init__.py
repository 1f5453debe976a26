"""Prepare training data from a large text corpus: clean, deduplicate, score, mix and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
select only the columns they need, so extra input columns never collide with internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
