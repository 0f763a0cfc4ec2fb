"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Each operator has its own module, and
`queries` applies them to the standard corpus tables.
"""
