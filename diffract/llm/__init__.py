"""Operators that prepare text for training language models, as Spark jobs over a ``documents`` table.

Functions that run in Spark's Python workers travel with the job, so the
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
