"""Text preparation for training language models: search, filtering, deduplication and token output.

Every module is one operation on DataFrames; :mod:`jobs` applies each of them
to the tables of a data folder. Nothing else in the library imports this
subpackage.
"""
