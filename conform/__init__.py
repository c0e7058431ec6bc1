"""conform: clean, remap and profile tabular exports on Apache Spark.

Given a DataFrame (or a headered CSV file) and a JSON mapping spec, the
library drops rows with blank cells, selects, renames and converts columns
(text that does not convert becomes NULL), and profiles every column's exact
distinct count and value frequencies in one distributed scan, returning a
table or writing a JSON report.
"""

import sys

try:
    from pyspark import cloudpickle

    # Functions of this package that run inside tasks (pandas UDFs, batch
    # folds) travel by value, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass
