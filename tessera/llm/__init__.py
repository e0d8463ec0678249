"""Operators that turn crawled text, chats and vectors into training data for language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
