"""Tarn: a lakehouse on plain Apache Spark.

Data is ingested from a paginated API, replicated databases and file drops. It moves through the
raw, staged and quality-checked zones into versioned curated tables, which feed KPI views,
dashboards and governance reports.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
