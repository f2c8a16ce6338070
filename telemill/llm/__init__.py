"""Training-data preparation: cleaning, deduplication, mixing and tokenised output."""

import sys

from pyspark import cloudpickle

# Pickle worker-side code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
