"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, mixing, archiving."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
