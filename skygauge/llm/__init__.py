"""Operators that prepare a text corpus for training language models.

They read ``doc_id`` and ``text`` and return their input with columns added. Unless documented
otherwise, each input row produces one output row, duplicates are preserved, null text is treated as
empty, and empty input returns an empty table with the full schema. Other columns pass through
unchanged, including nulls. An input column with the same name as an added column is overwritten.
"""
