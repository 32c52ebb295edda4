"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Most of its operators run Python on executors.
That code is pickled by value, so executors need the third-party dependencies but not this package.
"""

from pyspark import cloudpickle

import cohortwise

cloudpickle.register_pickle_by_value(cohortwise)
