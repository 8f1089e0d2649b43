"""Collect, average, store and analyse weather observations with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value the few Python helpers that run inside tasks, so executors do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
