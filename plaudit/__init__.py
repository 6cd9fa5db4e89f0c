"""Analytics and text-based machine learning for review platforms, built on PySpark."""

import sys

from pyspark import cloudpickle

from plaudit.dataset import Dataset, open_dump, open_tables
from plaudit.session import build_session
from plaudit.sources.dump import Dialect

__all__ = ["Dataset", "Dialect", "build_session", "open_dump", "open_tables"]

# Pickle the few executor-side helpers by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
