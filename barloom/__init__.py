"""A bronze / silver / gold data lake for market and crop time series, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the package's UDFs by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
