"""Review classification, topic modelling and LLM inference as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so helpers are serialised with each task and executors don't need it installed.
# Task code should therefore reference functions, not modules: referencing a module serialises all of its contents.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
