"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text` column. Each operator reads only its
documented columns, so other columns can have any name. Nothing else in the library depends on
this package.
"""
