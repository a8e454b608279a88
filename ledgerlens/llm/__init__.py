"""Operators for preparing language-model training corpora.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and, for some, ``source``); :mod:`ledgerlens.llm.queries` applies them to a
data folder.  The functions that run inside tasks travel with the job, so
executors need numpy, pyarrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
