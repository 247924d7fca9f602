"""Preparing text and web data for language-model training, on Spark DataFrames.

One module per operator: web archives, repeated passages, URL rules, toxicity,
nearest neighbours, sharding, source mixing, near-duplicates (by sets and by
fingerprints), quality rules, sequence packing, infilling texts and conversation
repair. ``queries`` applies each to a folder of tables.

Functions that run in Python workers travel to them by value, so a cluster's
workers need only the public libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
