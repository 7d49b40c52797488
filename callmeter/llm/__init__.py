"""Operators that turn a raw text corpus into training data for language models.

They share three conventions. A result column replaces an input column of the same name, and every
other input column passes through unchanged. Texts are never truncated. Models are fitted on a
sample of configurable size and then applied to every row.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
