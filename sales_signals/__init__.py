"""Retail sales and social-mention analytics on Spark.

Workbook cells are conformed into typed sales rows, rolled up into monthly
marts, and the best-selling product line of a month is matched against a
feed of public posts to find who is talking about it.  Every step is a
function from DataFrames to a DataFrame, so Catalyst sees one plan.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (vectorized UDFs, mapInPandas and
# state functions) are shipped by value, so executors need no install of
# this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
