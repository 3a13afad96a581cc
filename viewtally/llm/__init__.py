"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its own
docstring says otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- a null ``doc_id`` is allowed and sorts last;
- rows with the same ``doc_id`` and ``text`` count as one document, and each row gets its result;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input returns an empty DataFrame with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
