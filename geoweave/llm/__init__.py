"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`geoweave.llm.queries`
applies them to whole tables. Nothing else in the library depends on them.
"""
