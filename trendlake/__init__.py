"""PySpark jobs for fashion collection planning: layered tables, rules, retrieval, demand, workflow.

Functions handed to ``mapInPandas`` and ``applyInPandasWithState`` are pickled on the driver.
A function from an importable module is pickled by reference by default, which would require
every executor to have this package installed. The package registers itself to be pickled by
value instead, so the functions, classes and constants that worker code uses travel with the
task and executors need only PySpark, pandas and numpy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
