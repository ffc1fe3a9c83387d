"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
an operator documents otherwise:

- Other columns are ignored, regardless of name.
- Null text is treated as empty, and rows with a null id are dropped.
- Texts are never truncated. Task memory is bounded by one block of texts, or by the longest text.
- Rows with the same id are treated as duplicates and all get the same result.
- Empty input produces empty output.

Some results read from intermediate tables that the operator wrote to the shared directory. Pass a
``Workspace`` as ``results`` to have them cleaned up with that workspace; otherwise they persist.
"""

from forecourt.session import register_pickle_by_value

register_pickle_by_value(__name__)
