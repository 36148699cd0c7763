"""salesmart: a daily sales lakehouse on Spark.

Sales, sellers and categories are landed into dated lake snapshots, modelled as
star and snowflake schemas, summarised into revenue, count, mean and top-k
reports, checked against the serving schema's constraints and published.
Every operator is a function over Spark DataFrames; nothing collects table data
to the driver.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (HTTP fetches, file copies, partition
# counts) are shipped to executors by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
