"""Operators that turn a web crawl into training data for language models.

A documents table has an integer ``doc_id`` and a ``text`` column. Operators that return the
documents preserve all rows and all other columns; an output column overwrites an input column of
the same name. Each operator's docstring describes how it handles nulls, empty texts, ties and
duplicate rows. Texts are never truncated, and empty input returns an empty result with the usual
schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
