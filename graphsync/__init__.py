"""graphsync: reconcile delivered property-graph files with a stored graph on Spark.

A graph is a pair of DataFrames, nodes and edges. Delivered rows carry JSON
property text; the library decodes and validates them, keeps the latest
version per key, classifies each key as create, update or skip against the
stored graph, and writes the new tables. Everything is expressed as
DataFrame joins, aggregations and windows so that Catalyst and adaptive
execution plan the work.
"""

import sys

from pyspark import cloudpickle

# Functions and classes of this package that run on executors (pandas UDFs, batch
# writers) are shipped by value, so workers need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schema"]
