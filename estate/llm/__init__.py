"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; `queries`
applies them to stored tables.  Nothing else in the package depends on this
subpackage.
"""
