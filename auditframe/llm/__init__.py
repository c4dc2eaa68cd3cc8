"""Text corpus preprocessing for language model training.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise:

- A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed
  and carriage return. Null text is treated as empty. Text is never truncated.
- Every input row gets a result. Duplicate rows count as one document and get the same result. Rows
  that share only an id are each evaluated on their own text.
- A row with a null id is never compared with other documents, so they cannot cause any of its
  content to be removed.
- Other columns are passed through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
