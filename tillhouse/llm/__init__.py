"""Text preprocessing for language model training: extraction, filtering, scoring and encoding.

Documents are DataFrames with the columns `doc_id` and `text`. Unless an operator states otherwise,
null text is treated as empty, texts are never truncated, each input row produces one output row
(including duplicates), empty input produces empty output, and other columns are ignored regardless
of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
