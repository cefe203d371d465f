"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and defined results for odd input; `queries`
applies them to whole stored tables. Nothing outside this package imports it.
"""
