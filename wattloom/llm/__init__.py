"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as an empty
string, empty input produces empty output, and extra columns pass through, except that an output column replaces an
input column of the same name. Nothing else in the library imports this package.
"""

from wattloom.session import pickle_module_by_value

pickle_module_by_value(__name__)
