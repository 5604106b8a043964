"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id``, a string ``text`` and any additional columns.
These conventions apply to all operators; see each operator's docstring for its specific rules:

* Null text is treated as an empty string. Texts are always processed in full.
* A word is a sequence of characters other than ASCII whitespace.
* Empty input produces an empty result with the usual schema.
* An input column with the same name as an output column is overwritten. Other columns are never modified.
* Intermediate tables are written to the shared directory ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
