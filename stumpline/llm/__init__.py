"""Prepare text for training language models: filter, deduplicate, score, mix, format and pack."""

import sys

from pyspark import cloudpickle

from stumpline.operators import stages

# Pickle task code and its dependencies by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(stages)
