"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it; it uses the library's table and
scratch-folder helpers.
"""
