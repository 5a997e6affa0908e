"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Each documents any
other columns it reads and how it handles ties, null ids and duplicate rows. For all operators:

- Text is never truncated, and null text is treated as empty.
- Empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name; no other column names can collide.

Nothing else in tillbook depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need tillbook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
