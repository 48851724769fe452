"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own interface and the query functions
``(spark, data_dir) -> DataFrame`` that apply it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so clusters need no
# copy of the package on the executors' path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
