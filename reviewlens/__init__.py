"""reviewlens: review and catalog analytics as Spark DataFrame jobs.

The package turns raw book-review deliveries (CSV review records and loose
JSON product lines) into typed tables, and answers the questions asked of
them: does price go with review length, which words characterise a product
(exact and hashed TF-IDF), and which rows are copies, orphans or conflicts.

Every public function takes DataFrames (or a session and a folder) and
returns a DataFrame; nothing collects rows to the driver.

Sub-packages:

* ``sources``   -- declared schemas, table readers, record parsers, sinks
* ``functions`` -- column expressions (text lengths, word rules, guards)
* ``operators`` -- reusable DataFrame operators (statistics, TF-IDF,
  hashed features, ranking, data quality, classification)
* ``plans``     -- the named jobs, each a function of (spark, data_dir)
* ``streaming`` -- Structured Streaming versions of the load and
  aggregate jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (pandas UDFs, per-row functions,
# streaming state functions) is shipped with the task by value, so the
# executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
