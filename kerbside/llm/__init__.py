"""Prepare text corpora for language model training: filtering, deduplication, search, packing and output.

Operators take DataFrames, and `queries` applies each operator to the tables in a data directory. Nothing else in the
library depends on this package.
"""
