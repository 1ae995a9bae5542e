"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. All operators follow these conventions:

* Null text is treated as an empty string, and long text is never truncated.
* Rows are evaluated by content. IDs are only labels, so they may be null or duplicated.
* Other columns may have any name. An output column overwrites an input column of the same name.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written under ``spark.checkpoint.dir`` to tolerate executor loss.
* One session config is given a default if unset: see ``rows.limit_arrow_batches``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
