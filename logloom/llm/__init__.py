"""Operators for preparing text corpora: deduplication, token counts, packing, quality and more.

The functions that run inside Spark's Python workers travel with the job by value, so the
executors need Python, numpy and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
