"""Operators that prepare a corpus for training language models.

Text operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Unless documented
otherwise, they return one row per input row, including duplicate rows, duplicate ids and null ids, and no rows for
empty input. Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Filters return the input
columns unchanged.
"""
