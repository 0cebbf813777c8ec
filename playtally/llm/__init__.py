"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns; web pages have ``page_id``, ``url`` and ``html``.
Operators that pass input columns through overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
