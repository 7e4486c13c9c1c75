"""Operators that prepare a text corpus for language model training. See README.md in this directory for details."""

import sys

from pyspark import cloudpickle

# Pickle this package's modules by value to ship their code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
