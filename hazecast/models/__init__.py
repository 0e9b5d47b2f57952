"""Train, score and explain regression models of the daily index on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules["hazecast"])
