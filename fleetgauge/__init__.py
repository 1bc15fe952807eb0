"""Telemetry analytics for fleets of sensors, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
