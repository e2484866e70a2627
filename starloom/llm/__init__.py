"""Text preprocessing for language-model training: filtering, deduplication, decontamination, tokenising and sharding.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`, and follows the same contract:

- Null text is treated as empty, and text is never truncated, regardless of length.
- No other column is read, so other columns may have any name and contain nulls. Filters pass them through unchanged.
- The output has one row per input row, even for a null or duplicate `doc_id`. Rows with the same id and text are
  treated as duplicate deliveries of one document.
- An empty input produces an empty output with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so the executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
