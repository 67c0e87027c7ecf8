"""logloom: batch and streaming analytics for host syslogs and rating data on Apache Spark.

The package is organised by role:

* ``logloom.functions`` – column expressions (host labels, event times, user names, messages).
* ``logloom.sources`` – readers and writers for the raw tables, text log folders and rating files.
* ``logloom.operators`` – DataFrame-to-DataFrame operators (reports, anonymisation, ALS, ...).
* ``logloom.plans`` – named jobs that read a folder of tables and return a result DataFrame.
* ``logloom.streaming`` – Structured Streaming versions of the ingest and report jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
