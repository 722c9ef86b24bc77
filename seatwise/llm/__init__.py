"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator returns every input row with its result columns added. An input column with
the same name as a result column is overwritten; all other columns pass through, regardless of name.
"""
