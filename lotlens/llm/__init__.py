"""Operators that turn a raw text corpus into training data for language models.

All operators follow three conventions. Each input row is a separate document, even if its id or the whole
row is duplicated. Null text is treated as empty. Extra input columns may have any name; if an operator
passes them through, an output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

from lotlens import functions, operators

# Pickle this package by value so that executors do not need it installed. Classes and modules are
# serialised in full, so the shared helper packages they reference must be registered too.
for _package in (sys.modules[__name__], functions, operators):
    cloudpickle.register_pickle_by_value(_package)
