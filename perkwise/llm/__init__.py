"""Prepare a text corpus for training a language model: filter, deduplicate, mix, pack, search and archive it.

Nothing else in Perkwise depends on this package. Its operators read only the columns they reference
explicitly, so inputs may contain extra columns with any names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries but not Perkwise itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
