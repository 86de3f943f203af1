"""Preparation of training corpora: sharding, language and quality filters,
near-duplicate search, tokenising, secret and licence scans, packing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Spark's Python tasks travel with
# the job, so that executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
