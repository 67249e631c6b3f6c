"""Catalog analytics and content-based movie recommendation on Spark."""

import sys

from pyspark import cloudpickle

from reelkin.operators.cleaning import clean
from reelkin.operators.recommender import Recommender
from reelkin.session import build_session
from reelkin.sources.store import Table
from reelkin.sources.tables import read_table

__all__ = ["Recommender", "Table", "build_session", "clean", "read_table"]

# Pickle functions by value so they ship with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
