"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator returns one row per input row and preserves the input
columns. Added columns overwrite input columns of the same name.
"""
