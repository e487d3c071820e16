"""Profile speakers from their transcripts and predict their trait scores with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the helpers used in Python tasks by value,
# so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
