"""An order data platform on Apache Spark.

Orders arrive through three ingestion lanes: database snapshots, JSON events and CSV uploads. Each
lane validates its records and loads a staging table; the warehouse merges the lanes into one row
per order and builds sales tables and a star schema from the result.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
