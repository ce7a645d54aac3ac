"""Text corpus preprocessing for language-model training.

Each operator takes a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``).
``queries`` applies each operator to its table with production parameters. Unless documented otherwise:

- there is one output row per input row, so empty input gives empty output and duplicate rows get identical results;
- other columns pass through unchanged, except that a column with the same name as an output column is replaced;
- null text is treated as empty, and long text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
