"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``; other columns may have any names
without causing conflicts. ``queries`` applies each operator to the tables in a data folder. Spark handles
partitioning and shuffles, and tasks run the byte-level steps on Arrow batches with NumPy. Nothing else in the library
depends on this package.
"""
