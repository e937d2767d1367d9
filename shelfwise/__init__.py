"""shelfwise: retail sales, returns and stock analytics on Apache Spark.

Python functions that run inside tasks (the few vectorised helpers) are shipped to the
executors by value, so workers do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
