"""Operators that turn raw documents, web pages and embeddings into training data.

Nothing else in the library depends on this package. See README.md in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors. This only
# works for names imported from its modules, not for references to the modules themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
