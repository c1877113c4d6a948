"""Text preprocessing for LLM training: cleaning, deduplication, decontamination, tokenization and sharding.

All document operators follow these conventions:

- A documents DataFrame has an integer `doc_id` column and a `text` column. Other columns pass through unchanged,
  unless an output column of the same name overwrites them.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- A document is identified by its ID and text together. Duplicate rows count as one document and get the same
  result; rows with different text are distinct documents even if their IDs are equal or null.
- Where order matters, documents are sorted by ascending ID with nulls last. A hash of the text breaks ties.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so that it ships with the tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
