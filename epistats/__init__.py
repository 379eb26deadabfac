"""epistats: Spark-native analytics over epidemic case-count extracts.

The package lands CSV extracts (folders or zip archives) as Parquet tables in a
lake, registers them in the Spark catalog, builds the country models (profile,
weekly and monthly rankings), runs data checks, answers report questions and
keeps lake tables current from streams. Everything is a DataFrame function:
Spark plans, partitions and runs the work.

Subpackages:

* ``functions``  column builders (Sunday weeks, the exact ratio, bands, names)
* ``operators``  reusable DataFrame operators (de-duplication, ranking, joins,
  gap filling, report-series helpers)
* ``sources``    table readers, CSV and archive landing, the catalog
* ``plans``      models, reports, checks and analyses over the case tables
* ``streaming``  Structured Streaming jobs that keep lake tables current
* ``jobs``       one entry point per job, taking a dataset folder
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run in Python workers are sent to them whole, so
# that only the process that starts the jobs needs the package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
