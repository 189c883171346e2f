"""Operators that prepare text, pages, conversations and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
