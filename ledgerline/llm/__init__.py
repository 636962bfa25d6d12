"""Operators that prepare text corpora for language-model training.

Executor-side code is sent to the workers with the job, so they need the third-party
libraries installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
