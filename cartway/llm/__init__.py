"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They read no other
columns, so extra columns never affect a result or cause name conflicts. Filters pass extra
columns through; reports drop them. Nothing else in the library depends on this package.
"""
