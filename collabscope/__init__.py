"""collabscope: publication and research-collaboration analytics on Spark.

The library turns citation-index exports (WoS-style and Scopus-style records),
nested work records and small lookup tables into merged publication tables,
authorship tables, trend reports, institution worklists and search results.
Every operator is a plain ``DataFrame -> DataFrame`` function, and every job in
``collabscope.plans`` takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (mapInPandas,
# mapInArrow, foreachBatch) are shipped with the task, so executors do not
# need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
