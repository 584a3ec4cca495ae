"""Jobs that prepare a text corpus for training: filter, deduplicate, mix, tokenize, archive and search it."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
