"""Operators that turn a text corpus into training data for language models.

All take a DataFrame of documents with `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Each row is a separate document, even if it is a duplicate or its `doc_id` is null.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite input columns of the same name and preserve all others.

Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import wakeline

# Pickle the library's code by value so that executors can run tasks without having it installed.
cloudpickle.register_pickle_by_value(wakeline)
