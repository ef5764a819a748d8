"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Input columns are selected by name; other columns are ignored regardless of their names. Operators that return
  input rows preserve all input columns; an output column overwrites an input column of the same name.
* Behaviour for null or duplicate ids, null, empty or very long texts, and empty tables is defined in each docstring.
* Intermediate tables are written to shared storage, so losing an executor only reruns that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
