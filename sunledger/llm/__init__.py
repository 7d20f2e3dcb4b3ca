"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and null ``doc_id`` values sort last;
- reports have one row per input row, and duplicate rows get identical results;
- other columns are ignored regardless of name, and the ``drop_*`` filters pass them through unchanged;
- an empty corpus produces an empty result.

Task code is pickled by value and shipped with each task, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
