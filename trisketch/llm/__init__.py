"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
- Words are split on ASCII whitespace, and lowercasing applies only to A-Z. Only decontamination
  normalizes further, because missed benchmark leakage costs more than a missed duplicate.
- Other columns pass through, but are overwritten by output columns of the same name.
"""

from pyspark import cloudpickle

import trisketch

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(trisketch)
