"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames: duplicate removal, filters,
classifiers, extraction and packing. ``queries`` applies them to a folder of
tables (``documents``, ``pages``, ``labels``, ``benchmark``).
"""
