"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and text is never
  truncated;
- ``doc_id`` may be null or non-unique, and every input row gets a result, including duplicates;
- ``add_...`` functions overwrite existing columns with the same names as their outputs and
  preserve all others;
- empty input produces empty output.
"""
