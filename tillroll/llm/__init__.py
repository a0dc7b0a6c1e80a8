"""Preparing text corpora for language-model training.

Every operator takes DataFrames and column names, works on whole texts, and
returns one row per input row or per finding. The ``run_*`` functions read
the ``documents``, ``pages`` or ``embeddings`` table of a folder and return
the digest columns that a corpus report needs.

The functions that run inside tasks are sent to the executors with the job,
so this package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
