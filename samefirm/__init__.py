"""Record linkage for company data on Apache Spark: identify rows that refer to the same firm."""

import sys

from pyspark import cloudpickle

# Pickle Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
