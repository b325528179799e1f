"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Each operator describes how it
handles nulls, duplicate rows and extra columns. The rest of the library does not depend on this package.

Its modules are pickled by value with the tasks that use them, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
