"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage.  ``queries`` holds one job
per operator; every operator module can be used alone on any DataFrame.

The functions that run on executors travel with their tasks, so executors need
numpy, pandas, pyarrow and zstandard, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
