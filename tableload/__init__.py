"""tableload: load raw records into partitioned, catalogued Parquet tables with Spark.

The package reads JSON-lines feeds against a declared schema, enforces required
fields, writes Snappy Parquet partitioned by a key column with per-partition
replace or append, registers partitions and their statistics in the session
catalog, encodes and decodes bare Avro datums, imports and exports folder trees
of files, and runs the filter, grouping and top-k reports used on flight delays.

Every function takes DataFrames, paths and table names as arguments; the caller
owns the SparkSession.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (Arrow-batched
# codecs, per-group functions) are shipped with the job by value, so executors
# need no separate installation of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
