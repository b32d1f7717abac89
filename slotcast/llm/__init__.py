"""Jobs that turn a web crawl into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string;
- each input row produces one output row, even with duplicate rows, duplicate IDs or null IDs;
- other columns pass through regardless of name, but an output column overwrites an input column of the same name.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor reruns only its in-flight tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
