"""Corpus preparation for language models: cleaning, deduplication and tokenization.

Operators take a DataFrame with `doc_id` and `text`. No other columns are read, so extra columns can
have any name: reports omit them and filters pass them through unchanged. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
