"""Jobs that prepare a text corpus for training language models.

Each module defines one DataFrame operator and a job that applies it to the tables in a data
directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
