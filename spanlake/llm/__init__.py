"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator (``DataFrame -> DataFrame``, its own parameters) and the job that
runs it over the tables of a folder. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this subpackage's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
