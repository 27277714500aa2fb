"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.  Nothing else in ``tidemark`` imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need this
# package's requirements but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
